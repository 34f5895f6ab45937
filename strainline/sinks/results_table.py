"""The specimen results table: append-only loads, atomic whole-table replacement.

The table is a folder of versions plus a ``_CURRENT`` pointer naming
the live one.  Inside a version, every load is its own ``load=<id>``
partition, a column kept out of the eighteen-column view.  Writing a load
overwrites only that partition, so a job that is retried or a stream batch
that is replayed rewrites its own rows instead of appending them twice.  A
replacement (after cleaning or a merge) is written as a new version and made
live by rewriting the pointer, so readers see the old table or the new one.
The pointer also names the loads of earlier versions that were replaced.  Any
other load there was added while a replacement ran, and is read from where it
is; so none is lost, however late it ends.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from urllib.parse import unquote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strainline.layout import RESULT_COLUMNS, RESULT_SCHEMA
from strainline.sinks import storage

POINTER = "_CURRENT"
FIRST_VERSION = "v-000001"
LOAD = "load"


def new_load_id() -> str:
    return "l" + uuid.uuid4().hex[:16]


class ResultsTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _pointer(self) -> str:
        return storage.join(self.root, POINTER)

    def _state(self) -> tuple[str | None, dict[str, list[str]]]:
        """The live version, and the replaced loads of each earlier one."""
        version, _, replaced = (storage.read_text(self._pointer()) or "").partition("\n")
        return version.strip() or None, json.loads(replaced or "{}")

    def current_version(self) -> str | None:
        return self._state()[0]

    def _path(self, version: str) -> str:
        return storage.join(self.root, version)

    def loads(self) -> dict[str, set[str]]:
        """The loads that the table consists of now, by version; the live version comes first."""
        version, replaced = self._state()
        return {version: self._loads(version)} | self._late(replaced) if version else {}

    def _late(self, replaced: dict[str, list[str]]) -> dict[str, set[str]]:
        """The loads that earlier versions got while they were being replaced."""
        found = {version: self._loads(version) - set(loads) for version, loads in replaced.items()}
        return {version: loads for version, loads in found.items() if loads}

    def read(self, spark: SparkSession, with_load: bool = False, loads: dict[str, set[str]] | None = None) -> DataFrame:
        """The table (empty if it has no load), or these of its ``loads``, in the eighteen result columns."""
        loads = self.loads() if loads is None else loads
        cols = RESULT_COLUMNS + ([LOAD] if with_load else [])
        if not loads:
            empty = spark.createDataFrame([], RESULT_SCHEMA).withColumn(LOAD, F.lit(None).cast("string"))
            return empty.select(*cols)
        schema = StructType([*RESULT_SCHEMA.fields, StructField(LOAD, StringType())])
        versions = [
            spark.read.schema(schema).option("basePath", self._path(version)).parquet(self._path(version)).filter(F.col(LOAD).isin(*names))
            for version, names in loads.items()
        ]
        df = reduce(DataFrame.unionByName, versions)
        return df.select(*[F.col(c).cast(RESULT_SCHEMA[c].dataType) if c != LOAD else F.col(c).cast("string") for c in cols])

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        """Write ``rows`` as load ``load_id`` in one job; rewriting a load replaces only it."""
        self.write_loads(rows.withColumn(LOAD, F.lit(load_id)), [load_id])

    def write_loads(self, rows: DataFrame, load_ids: list[str]) -> None:
        """Write several loads in one job; ``rows`` name theirs in ``load``, and each load replaces only itself."""
        version, replaced = self._state()
        held: dict[str, list[str]] = {}
        for load_id in load_ids:
            holders = [
                earlier for earlier, names in replaced.items()
                if load_id not in names and storage.exists(storage.join(self._path(earlier), f"{LOAD}={load_id}"))
            ]
            held.setdefault((holders or [version or FIRST_VERSION])[0], []).append(load_id)
        for holder, names in held.items():
            self._write(rows if len(held) == 1 else rows.filter(F.col(LOAD).isin(names)), names[0], holder, overwrite=True)
        if self.current_version() is None:
            storage.write_text_atomic(self._pointer(), FIRST_VERSION)

    def append(self, rows: DataFrame) -> str:
        """Add rows as a new load; existing rows are untouched and nothing is deduplicated."""
        load_id = new_load_id()
        self.write_load(rows, load_id)
        return load_id

    def replace(self, rows: DataFrame, loads: dict[str, set[str]] | None = None) -> None:
        """Write ``rows`` as a new version, then switch the pointer to it.

        ``rows`` may carry a ``load`` column to keep its rows' loads; otherwise
        the whole table becomes one load.  They take the place of ``loads``, by
        default all that the table has when the replacement starts.  Rows made
        from the table itself should be read with the same ``loads``, so that a
        load added after the reading stays.
        """
        loads = self.loads() if loads is None else loads
        new = "v-" + uuid.uuid4().hex[:12]
        self._write(rows, new_load_id(), new, overwrite=False)
        version, replaced = self._state()
        if version != next(iter(loads), None):
            raise RuntimeError("the results table was replaced by another job meanwhile; run this one again")
        for earlier, names in (loads or {FIRST_VERSION: set()}).items():
            replaced[earlier] = sorted(names.union(replaced.get(earlier, [])))
        storage.write_text_atomic(self._pointer(), f"{new}\n{json.dumps(replaced)}")

    def _loads(self, version: str) -> set[str]:
        """The loads that a version holds."""
        fs, path = storage.resolve(self._path(version))
        found = fs.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
        return {unquote(info.base_name.removeprefix(f"{LOAD}=")) for info in found if info.base_name.startswith(f"{LOAD}=")}

    def _write(self, rows: DataFrame, load_id: str, version: str, overwrite: bool) -> None:
        load = F.col(LOAD) if LOAD in rows.columns else F.lit(load_id)
        out = rows.select(*RESULT_COLUMNS, load.alias(LOAD))
        writer = out.write.partitionBy(LOAD)
        if overwrite:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("errorifexists")
        writer.parquet(self._path(version))


class CatalogTable:
    """A results table of the session's catalog, created by its first load.

    Loads are partitions, as in :class:`ResultsTable`, so a repeated load
    replaces its own rows.
    """

    def __init__(self, name: str):
        self.name = name

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name).select(*RESULT_COLUMNS)

    def write_loads(self, rows: DataFrame, load_ids: list[str]) -> None:
        """Write several loads, which ``rows`` name in ``load``."""
        for load_id in load_ids:
            self.write_load(rows.filter(F.col(LOAD) == load_id), load_id)

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        spark = rows.sparkSession
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULT_SCHEMA)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {LOAD} string) USING parquet PARTITIONED BY ({LOAD})")
        spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({LOAD} = '{load_id}') SELECT * FROM {{rows}}",
            rows=rows.select(*RESULT_COLUMNS),
        )
