import os

import pyarrow.parquet as pq
import pytest

from strainline.plans import reingestion as ri
from strainline.plans import results_reports as rr
from tests.compare import TABLES


@pytest.fixture(scope="module")
def empty_tables(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(pq.read_table(os.path.join(sf001, name + ".parquet")).slice(0, 0), folder / (name + ".parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query", [ri.rebuild_from_archive, ri.reupload_changes, rr.column_dependencies, rr.similar_materials], ids=lambda q: q.__name__
)
def test_empty_tables_give_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
