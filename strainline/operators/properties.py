"""Material-property reports over cleaned specimen results.

Every report groups by batch-like keys with Spark's partial (map-side)
aggregation, so a pellet batch holding a large share of all rows is combined
inside each task before the shuffle and never lands in one task whole.
Values are used only when finite: NULL, NaN and infinities are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from strainline.functions.numbers import is_finite
from strainline.layout import MEASUREMENTS
from strainline.operators.results import normalised_direction, normalised_operator
from strainline.sources.folders import folders_of_names

DIRECTIONS = ("MD", "TD")


def with_direction(results: DataFrame) -> DataFrame:
    """Rows tested along MD or TD, with the normalised ``direction``."""
    return results.withColumn("direction", normalised_direction()).filter(
        F.col("direction").isin(*DIRECTIONS)
    )


def property_summary(results: DataFrame) -> DataFrame:
    """count, mean, sample sd, min and max of every measurement per pellet and direction."""
    long = with_direction(results).unpivot(
        ["pellet_id", "direction"], list(MEASUREMENTS), "measurement", "value"
    )
    return (
        long.filter(is_finite(F.col("value")))
        .groupBy("pellet_id", "direction", "measurement")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sd"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def scaled_materials(summary: DataFrame) -> DataFrame:
    """Each material (pellet and direction) that has all six means, as a ``place`` with one axis per measurement.

    Means are divided by their standard deviation over the direction's
    materials; a measurement in which these don't differ is 0 for all.
    """
    means = summary.groupBy("pellet_id", "direction").agg(
        *(F.max(F.when(F.col("measurement") == m, F.col("mean"))).alias(m) for m in MEASUREMENTS)
    ).dropna(subset=list(MEASUREMENTS))
    spread = means.groupBy("direction").agg(*(F.stddev_samp(m).alias(f"_{m}") for m in MEASUREMENTS))
    scaled = (F.when(F.col(f"_{m}") > 0, F.col(m) / F.col(f"_{m}")).otherwise(0.0) for m in MEASUREMENTS)
    return means.join(F.broadcast(spread), "direction").select("pellet_id", "direction", F.array(*scaled).alias("place"))


def machines_of_files(results: DataFrame, folders: DataFrame) -> DataFrame:
    """The machine of each source file whose name lies in the watch folders of exactly one."""
    return (
        folders_of_names(results.select("source_file").distinct(), folders.select("watch_prefix", "machine"))
        .groupBy("source_file")
        .agg(F.min("machine").alias("machine"), F.max("machine").alias("_last"))
        .filter("machine = _last")
        .drop("_last")
    )


def machine_bias(results: DataFrame, folders: DataFrame) -> DataFrame:
    """How high each machine reads against the others on materials that several tested.

    A material is a pellet and direction.  Values are added up per file before
    files are tied to machines, so no hot pellet is joined row by row; a
    material's list then has one entry per machine.
    """
    material = ["pellet_id", "direction", "measurement"]
    long = with_direction(results).unpivot(
        ["source_file", "pellet_id", "direction"], list(MEASUREMENTS), "measurement", "value"
    )
    per_file = (
        long.filter(is_finite(F.col("value")))
        .groupBy("source_file", *material)
        .agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    )
    machines = machines_of_files(results, folders)
    means = (
        per_file.join(machines, "source_file")
        .groupBy("machine", *material)
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    )
    tested = means.groupBy(*material).agg(F.sort_array(F.collect_list(F.struct("machine", "n", "mean"))).alias("all"))

    def compared(m):
        others = F.filter("all", lambda o: o["machine"] != m["machine"])
        average = F.aggregate(others, F.lit(0.0), lambda s, o: s + o["mean"]) / F.size(others)
        ratio = F.when(average != 0, m["mean"] / average)
        return F.struct(m["machine"].alias("machine"), m["n"].alias("n"), ratio.alias("ratio"))

    return (
        tested.filter(F.size("all") > 1)
        .select("measurement", F.inline(F.transform("all", compared)))
        .filter(F.col("ratio").isNotNull())
        .groupBy("machine", "measurement")
        .agg(
            F.count("ratio").alias("materials"),
            F.sum("n").alias("specimens"),
            F.avg("ratio").alias("mean_ratio"),
            F.stddev_samp("ratio").alias("sd_ratio"),
        )
    )


def direction_ratio(results: DataFrame) -> DataFrame:
    """Mean max stress along MD over TD, per extrusion having both."""
    df = with_direction(results).filter(is_finite(F.col("max_stress_mpa")))
    md = F.col("direction") == "MD"
    td = F.col("direction") == "TD"
    agg = df.groupBy("extrusion_id").agg(
        F.count_if(md).alias("md_n"),
        F.count_if(td).alias("td_n"),
        F.avg(F.when(md, F.col("max_stress_mpa"))).alias("md_mean"),
        F.avg(F.when(td, F.col("max_stress_mpa"))).alias("td_mean"),
    )
    return agg.filter((F.col("md_n") > 0) & (F.col("td_n") > 0)).withColumn(
        "ratio", F.when(F.col("td_mean") != 0, F.col("md_mean") / F.col("td_mean"))
    )


def stress_scores(results: DataFrame, min_group: int = 5) -> DataFrame:
    """``results`` with ``direction`` and ``z``: how many sample sds the max stress is from its group's mean."""
    df = with_direction(results).filter(is_finite(F.col("max_stress_mpa")))
    stats = (
        df.groupBy("pellet_id", "direction")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("max_stress_mpa").alias("_mean"),
            F.stddev_samp("max_stress_mpa").alias("_sd"),
        )
        .filter((F.col("_n") >= min_group) & (F.col("_sd") > 0))
    )
    z = (F.col("max_stress_mpa") - F.col("_mean")) / F.col("_sd")
    return df.join(stats, ["pellet_id", "direction"]).withColumn("z", z)


def stress_outliers(results: DataFrame, threshold: float = 3.0, min_group: int = 5) -> DataFrame:
    """Specimens whose max stress is more than ``threshold`` sample sds from their group."""
    return (
        stress_scores(results, min_group)
        .filter(F.abs(F.col("z")) > threshold)
        .select("source_file", "sample", "sample_number", "pellet_id", "direction", "max_stress_mpa", "z")
    )


def operator_daily_counts(results: DataFrame) -> DataFrame:
    """Specimens and distinct report files per operator and test day."""
    df = results.filter(F.col("timestamp_start").isNotNull())
    return df.groupBy(
        normalised_operator().alias("operator"), F.to_date("timestamp_start").alias("day")
    ).agg(F.count(F.lit(1)).alias("specimens"), F.count_distinct("source_file").alias("files"))


#: Start of the outermost bands, in either direction, whose number fits a 32-bit integer.
LAST_BAND = 2_147_483_640


def humidity_bands(results: DataFrame, width: int = 10) -> DataFrame:
    """Strength and elongation per relative-humidity band of ``width`` points.

    Readings beyond what an integer band can name, which only a faulty sensor
    gives, count in the outermost band on their side.
    """
    humidity = F.col("relative_humidity_pct")
    df = results.filter(is_finite(humidity))
    last = LAST_BAND // width * width
    band = (F.floor(F.greatest(F.least(humidity, F.lit(float(last))), F.lit(float(-last))) / width) * width).cast("int")
    stress = F.when(is_finite(F.col("max_stress_mpa")), F.col("max_stress_mpa"))
    brk = F.when(is_finite(F.col("break_pct")), F.col("break_pct"))
    return df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("specimens"),
        F.count(stress).alias("stress_n"),
        F.avg(stress).alias("stress_mean"),
        F.count(brk).alias("break_n"),
        F.avg(brk).alias("break_mean"),
    )


def rolling_stress(results: DataFrame, days: int = 7) -> DataFrame:
    """Daily and trailing ``days``-day mean max stress per pellet batch.

    Each pellet-day total is sent to the ``days`` days it contributes to and
    summed there, so no window has to hold a pellet's whole history.
    """
    df = results.filter(F.col("timestamp_start").isNotNull() & is_finite(F.col("max_stress_mpa")))
    daily = df.groupBy("pellet_id", F.to_date("timestamp_start").alias("day")).agg(
        F.count(F.lit(1)).alias("day_n"),
        F.sum("max_stress_mpa").alias("_sum"),
    )
    spread = daily.select(
        "pellet_id", "day", "day_n", "_sum", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")
    ).select("pellet_id", F.date_add("day", F.col("_k")).alias("day"), "day_n", "_sum")
    rolling = spread.groupBy("pellet_id", "day").agg(
        F.sum("day_n").alias("rolling_n"), F.sum("_sum").alias("_rsum")
    )
    return daily.join(rolling, ["pellet_id", "day"]).select(
        "pellet_id",
        "day",
        "day_n",
        (F.col("_sum") / F.col("day_n")).alias("day_mean"),
        "rolling_n",
        (F.col("_rsum") / F.col("rolling_n")).alias("rolling_mean"),
    )


def stress_humidity_fit(results: DataFrame, min_rows: int = 20) -> DataFrame:
    """Least-squares line of max stress on humidity per pellet batch."""
    df = results.filter(is_finite(F.col("max_stress_mpa")) & is_finite(F.col("relative_humidity_pct")))
    x, y = F.col("relative_humidity_pct"), F.col("max_stress_mpa")
    agg = df.groupBy("pellet_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cxy"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_minx"),
        F.max(x).alias("_maxx"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    fit = agg.filter((F.col("n") >= min_rows) & (F.col("_minx") < F.col("_maxx"))).withColumn("slope", slope)
    r2 = F.when(
        F.col("_vy") > 0,
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))),
    )
    return fit.select(
        "pellet_id",
        "n",
        "slope",
        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


def top_pellets(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pellet batches with the most specimens, ties by pellet id."""
    agg = results.groupBy("pellet_id").agg(
        F.count(F.lit(1)).alias("specimens"), F.count_distinct("source_file").alias("files")
    )
    top = agg.orderBy(F.desc("specimens"), F.asc("pellet_id")).limit(k)
    w = Window.orderBy(F.desc("specimens"), F.asc("pellet_id"))
    return top.select(F.row_number().over(w).alias("rank"), "pellet_id", "specimens", "files")


def stress_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of max stress per group."""
    df = with_direction(results).filter(is_finite(F.col("max_stress_mpa")))
    q = F.percentile_approx("max_stress_mpa", [0.5, 0.9], accuracy)
    return (
        df.groupBy("pellet_id", "direction")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("pellet_id", "direction", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
