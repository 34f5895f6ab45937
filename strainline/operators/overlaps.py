"""Reports that hold mostly the same specimens.

Comparing every two reports is out of the question, and so is counting shared
rows from each row's list of reports when a row is common.  Two facts narrow
the search.  Reports with equal rows form one class, so copies are compared
once.  And a report that shares more than half of its rows with another one
must share at least one of any half of them; the half taken is that of its
rarest rows, which few other reports hold.  Pairs found that way are then
compared on all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.layout import DEFAULT_LAYOUT, ReportLayout
from strainline.operators import structure as st
from strainline.workspace import staged


def row_sets(parsed: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Accepted reports with ``rows``, hashes of their distinct specimen rows as text, and their content's hash."""
    texts = lambda row: F.md5(F.to_json(F.array(*[row[c.column] for c in layout.columns])))
    tested = F.filter(
        F.zip_with("bound_rows", "typed_rows", lambda b, t: F.when(t["sample"].isNotNull(), texts(b))), F.isnotnull
    )
    found = F.struct(F.array_sort(F.array_distinct(tested)).alias("rows"), F.sha2("content", 256).alias("content_hash"))
    accepted = F.when(F.col("inferred_reason").isNull(), F.array(found))
    return st.explode_rows(parsed, accepted, "content_hash", "bucket", "source_file")


def partly_equal(reports: DataFrame) -> DataFrame:
    """Pairs of reports that share more than half of the smaller one's distinct rows.

    ``reports`` comes from :func:`row_sets`.  The report first in order of
    bucket and name comes first, and each pair is listed once.
    """
    files = staged(reports.withColumn("kind", F.sha2(F.array_join("rows", ""), 256)), "row-sets")
    kinds = staged(files.groupBy("kind").agg(F.first("rows").alias("rows")).withColumn("n", F.size("rows")), "row-sets")
    rows = kinds.select("kind", "n", F.explode("rows").alias("row"))
    common = rows.groupBy("row").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    # Rows that no other class holds come first and can't lead to a pair, so only the others are joined.
    shared = staged(rows.join(common, "row"), "shared-rows")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("holders"), "row"))
    # Counted from the most common row, the rarer half starts after the first half of all rows.
    rare = shared.withColumn("place", place).filter(F.col("place") > F.floor(F.col("n") / 2))
    other = shared.select(F.col("kind").alias("other"), F.col("n").alias("other_n"), "row")
    larger = F.struct("other_n", "other") > F.struct("n", "kind")
    pairs = rare.select("kind", "n", "row").join(other, "row").filter(larger).select("kind", "other").distinct()

    left, right = kinds.withColumnRenamed("rows", "mine"), kinds.select(F.col("kind").alias("other"), F.col("rows").alias("theirs"))
    compared = pairs.join(left, "kind").join(right, "other").select(
        "kind", "other", F.size(F.array_intersect("mine", "theirs")).cast("long").alias("shared_rows"), "n"
    )
    close = compared.filter(2 * F.col("shared_rows") > F.col("n")).drop("n")
    same = kinds.filter("n > 0").select("kind", F.col("kind").alias("other"), F.col("n").cast("long").alias("shared_rows"))

    about = files.select("kind", F.struct("bucket", "source_file", F.size("rows").cast("long").alias("n"), "content_hash").alias("a"))
    joined = close.unionByName(same).join(about, "kind").join(about.select(F.col("kind").alias("other"), F.col("a").alias("b")), "other")
    names = lambda side: F.struct(f"{side}.bucket", f"{side}.source_file")
    joined = joined.filter((F.col("kind") != F.col("other")) | (names("a") < names("b")))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return joined.select(first.alias("a"), second.alias("b"), "shared_rows").select(
        "a.bucket",
        "a.source_file",
        F.col("b.bucket").alias("other_bucket"),
        F.col("b.source_file").alias("other_file"),
        F.col("a.n").alias("file_rows"),
        F.col("b.n").alias("other_rows"),
        "shared_rows",
        (F.col("a.content_hash") == F.col("b.content_hash")).alias("same_bytes"),
    )
