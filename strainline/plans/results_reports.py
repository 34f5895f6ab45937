"""Reports over the results table, as jobs of ``(spark, tables_dir)``.

Most reports read the cleaned table (:func:`results_dedup`): each source
file's latest load, with verbatim repeats collapsed.  The ``*_SQL``
constants state the same results in plain SQL over a view named
``results_history``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.functions.time import utc_month
from strainline.layout import MEASUREMENTS
from strainline.operators import dependencies, drift, iterative, properties, results
from strainline.operators.neighbours import nearest_others
from strainline.operators.sessions import overlapping, sessionize
from strainline.sinks import storage
from strainline.sinks.results_table import ResultsTable
from strainline.sources.tables import read_table
from strainline.workspace import new_run_dir, staged


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "results_history")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.dedup(_history(spark, tables_dir))


_DEDUP_CTE = """
dedup AS (
  SELECT DISTINCT r.*
  FROM results_history r
  JOIN (SELECT source_file, max(processed_at) AS m FROM results_history GROUP BY source_file) l
    ON r.source_file = l.source_file AND r.processed_at = l.m
),
dir AS (
  SELECT *, upper(regexp_replace(test_direction, '^\\s+|\\s+$', '', 'g')) AS direction FROM dedup
)"""

RESULTS_DEDUP_SQL = "WITH" + _DEDUP_CTE + "\nSELECT * EXCLUDE (direction) FROM dir"


def results_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table cleaned of repeated loads, replaced atomically in place.

    The table is staged as a fresh copy of ``results_history`` in the run's
    shared folder, cleaned with :meth:`ResultsTable.replace`, and read back.
    """
    table = ResultsTable(new_run_dir(spark, "results-dedup"))
    table.replace(_history(spark, tables_dir))
    table.replace(results.dedup(table.read(spark)))
    return table.read(spark)


PELLET_PROPERTY_SUMMARY_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """,
u AS (
  UNPIVOT (SELECT pellet_id, direction, youngs_modulus_mpa, offset_yield_mpa, max_load_n,
                  max_stress_mpa, break_pct, toughness_mpa
           FROM dir WHERE direction IN ('MD', 'TD'))
  ON youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa
  INTO NAME measurement VALUE value
)
SELECT pellet_id, direction, measurement, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS sd, min(value) AS min, max(value) AS max
FROM u WHERE isfinite(value)
GROUP BY pellet_id, direction, measurement"""
)


def pellet_property_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sd, min and max of every measurement per pellet batch and direction."""
    return properties.property_summary(_clean(spark, tables_dir))


SIMILAR_MATERIALS_SQL = (
    "WITH p AS ("
    + PELLET_PROPERTY_SUMMARY_SQL
    + """),
s AS (
  SELECT *, stddev_samp(mean) OVER (PARTITION BY direction, measurement) AS spread
  FROM p WHERE (pellet_id, direction) IN (SELECT (pellet_id, direction) FROM p GROUP BY ALL HAVING count(*) = 6)
),
d AS (
  SELECT a.pellet_id, a.direction, b.pellet_id AS other_pellet_id,
         sqrt(sum(CASE WHEN a.spread > 0 THEN ((a.mean - b.mean) / a.spread) ** 2 ELSE 0 END)) AS distance
  FROM s a JOIN s b ON a.direction = b.direction AND a.measurement = b.measurement AND a.pellet_id <> b.pellet_id
  GROUP BY ALL
)
SELECT pellet_id, direction, CAST(row_number() OVER near AS INTEGER) AS rank, other_pellet_id, distance
FROM d WINDOW near AS (PARTITION BY pellet_id, direction ORDER BY distance, other_pellet_id)
QUALIFY rank <= 5"""
)


def similar_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which five pellet batches behave most like each one, as substitutes when it runs out?"""
    materials = properties.scaled_materials(pellet_property_summary(spark, tables_dir))
    points = materials.withColumnsRenamed({"direction": "kind", "pellet_id": "key"})
    return nearest_others(points, axes=len(MEASUREMENTS)).select(
        F.col("key").alias("pellet_id"), F.col("kind").alias("direction"), "rank", F.col("other").alias("other_pellet_id"), "distance"
    )


INSTRUMENT_BIAS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """,
machines AS (
  SELECT s.source_file, min(f.machine) AS machine
  FROM (SELECT DISTINCT source_file FROM dedup) s JOIN watch_folders f ON starts_with(s.source_file, f.watch_prefix)
  GROUP BY s.source_file HAVING count(DISTINCT f.machine) = 1
),
u AS (
  UNPIVOT (SELECT machine, pellet_id, direction, youngs_modulus_mpa, offset_yield_mpa, max_load_n,
                  max_stress_mpa, break_pct, toughness_mpa
           FROM dir JOIN machines USING (source_file) WHERE direction IN ('MD', 'TD'))
  ON youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct, toughness_mpa
  INTO NAME measurement VALUE value
),
m AS (
  SELECT machine, pellet_id, direction, measurement, count(*) AS n, avg(value) AS mean
  FROM u WHERE isfinite(value) GROUP BY ALL
),
r AS (
  SELECT a.machine, a.measurement, a.n, a.mean / avg(b.mean) AS ratio
  FROM m a JOIN m b ON a.pellet_id = b.pellet_id AND a.direction = b.direction
    AND a.measurement = b.measurement AND a.machine <> b.machine
  GROUP BY a.machine, a.pellet_id, a.direction, a.measurement, a.n, a.mean HAVING avg(b.mean) <> 0
)
SELECT machine, measurement, count(*) AS materials, sum(n)::BIGINT AS specimens,
       avg(ratio) AS mean_ratio, stddev_samp(ratio) AS sd_ratio
FROM r GROUP BY machine, measurement"""
)


def instrument_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which machine reads higher or lower than the others on the same materials?"""
    return properties.machine_bias(_clean(spark, tables_dir), read_table(spark, tables_dir, "watch_folders"))


def machine_drift_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When did a machine begin to read higher or lower than usual?"""
    clean = staged(_clean(spark, tables_dir), "clean")
    machines = properties.machines_of_files(clean, read_table(spark, tables_dir, "watch_folders"))
    scores = properties.stress_scores(clean).filter(F.col("timestamp_start").isNotNull())
    return drift.drift_signals(scores.join(machines, "source_file"))


EXTRUSION_DIRECTION_RATIO_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """
SELECT extrusion_id, md_n, td_n, md_mean, td_mean,
       CASE WHEN td_mean <> 0 THEN md_mean / td_mean END AS ratio
FROM (
  SELECT extrusion_id,
         count(*) FILTER (WHERE direction = 'MD') AS md_n,
         count(*) FILTER (WHERE direction = 'TD') AS td_n,
         avg(max_stress_mpa) FILTER (WHERE direction = 'MD') AS md_mean,
         avg(max_stress_mpa) FILTER (WHERE direction = 'TD') AS td_mean
  FROM dir WHERE direction IN ('MD', 'TD') AND isfinite(max_stress_mpa)
  GROUP BY extrusion_id
) WHERE md_n > 0 AND td_n > 0"""
)


def extrusion_direction_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anisotropy per extruded film: mean MD max stress over mean TD max stress."""
    return properties.direction_ratio(_clean(spark, tables_dir))


SPECIMEN_OUTLIERS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """,
v AS (SELECT * FROM dir WHERE direction IN ('MD', 'TD') AND isfinite(max_stress_mpa)),
g AS (
  SELECT pellet_id, direction, count(*) AS n, avg(max_stress_mpa) AS m, stddev_samp(max_stress_mpa) AS s
  FROM v GROUP BY pellet_id, direction HAVING count(*) >= 5 AND stddev_samp(max_stress_mpa) > 0
)
SELECT v.source_file, v.sample, v.sample_number, v.pellet_id, v.direction, v.max_stress_mpa,
       (v.max_stress_mpa - g.m) / g.s AS z
FROM v JOIN g USING (pellet_id, direction)
WHERE abs((v.max_stress_mpa - g.m) / g.s) > 3"""
)


def specimen_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specimens more than three sample sds from their pellet batch and direction."""
    return properties.stress_outliers(_clean(spark, tables_dir))


OPERATOR_DAILY_COUNTS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """
SELECT upper(regexp_replace(user_initials, '^\\s+|\\s+$', '', 'g')) AS operator,
       CAST(timestamp_start AS DATE) AS day, count(*) AS specimens, count(DISTINCT source_file) AS files
FROM dedup WHERE timestamp_start IS NOT NULL
GROUP BY 1, 2"""
)


def operator_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specimens and report files each operator tested per day."""
    return properties.operator_daily_counts(_clean(spark, tables_dir))


HUMIDITY_BAND_STATS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """
SELECT CAST(floor(relative_humidity_pct / 10) * 10 AS INTEGER) AS band, count(*) AS specimens,
       count(*) FILTER (WHERE isfinite(max_stress_mpa)) AS stress_n,
       avg(max_stress_mpa) FILTER (WHERE isfinite(max_stress_mpa)) AS stress_mean,
       count(*) FILTER (WHERE isfinite(break_pct)) AS break_n,
       avg(break_pct) FILTER (WHERE isfinite(break_pct)) AS break_mean
FROM dedup WHERE isfinite(relative_humidity_pct)
GROUP BY 1"""
)


def humidity_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength and elongation per ten-point relative humidity band."""
    return properties.humidity_bands(_clean(spark, tables_dir))


TEST_SESSIONS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """,
o AS (
  SELECT upper(regexp_replace(user_initials, '^\\s+|\\s+$', '', 'g')) AS operator, timestamp_start, source_file
  FROM dedup WHERE timestamp_start IS NOT NULL
),
d AS (
  SELECT operator, timestamp_start, lag(timestamp_start) OVER (PARTITION BY operator ORDER BY timestamp_start) AS prev
  FROM (SELECT DISTINCT operator, timestamp_start FROM o)
),
s AS (
  SELECT operator, timestamp_start,
         sum(CASE WHEN prev IS NULL OR timestamp_start - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY operator ORDER BY timestamp_start) AS sid
  FROM d
)
SELECT o.operator, min(o.timestamp_start) AS session_start, max(o.timestamp_start) AS session_end,
       count(*) AS specimens, count(DISTINCT o.source_file) AS files
FROM o JOIN s USING (operator, timestamp_start)
GROUP BY o.operator, s.sid"""
)


def test_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's tests grouped into sessions split by gaps over thirty minutes."""
    df = _clean(spark, tables_dir).filter(F.col("timestamp_start").isNotNull())
    df = df.select(
        results.normalised_operator().alias("operator"), "timestamp_start", "source_file"
    )
    labelled = sessionize(df, "operator", "timestamp_start", 30 * 60)
    return labelled.groupBy("operator", "session_start").agg(
        F.max("timestamp_start").alias("session_end"),
        F.count(F.lit(1)).alias("specimens"),
        F.count_distinct("source_file").alias("files"),
    )


OVERLAPPING_SESSIONS_SQL = (
    "WITH s AS ("
    + TEST_SESSIONS_SQL
    + """)
SELECT a.operator, a.session_start, b.operator AS other_operator, b.session_start AS other_start,
       greatest(a.session_start, b.session_start) AS overlap_start, least(a.session_end, b.session_end) AS overlap_end
FROM s a JOIN s b ON a.operator < b.operator AND a.session_start <= b.session_end AND b.session_start <= a.session_end"""
)


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which operators tested at the same time?"""
    return overlapping(test_sessions(spark, tables_dir))


ROLLING_STRESS_TREND_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """,
d AS (
  SELECT pellet_id, CAST(timestamp_start AS DATE) AS day, count(*) AS day_n, sum(max_stress_mpa) AS s
  FROM dedup WHERE timestamp_start IS NOT NULL AND isfinite(max_stress_mpa)
  GROUP BY 1, 2
)
SELECT a.pellet_id, a.day, a.day_n, a.s / a.day_n AS day_mean,
       sum(b.day_n) AS rolling_n, sum(b.s) / sum(b.day_n) AS rolling_mean
FROM d a JOIN d b ON a.pellet_id = b.pellet_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.pellet_id, a.day, a.day_n, a.s"""
)


def rolling_stress_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pellet batch's daily and seven-day rolling mean max stress."""
    return properties.rolling_stress(_clean(spark, tables_dir))


def material_lineage_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pellet batches linked through shared extrusions into connected lineages."""
    return iterative.lineage_components(_clean(spark, tables_dir))


def iterative_sigma_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust batch strength by repeated three-sigma clipping of max stress."""
    return iterative.sigma_clip(_clean(spark, tables_dir))


STRESS_HUMIDITY_FIT_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """
SELECT pellet_id, count(*) AS n, regr_slope(max_stress_mpa, relative_humidity_pct) AS slope,
       regr_intercept(max_stress_mpa, relative_humidity_pct) AS intercept,
       CASE WHEN var_samp(max_stress_mpa) > 0 THEN regr_r2(max_stress_mpa, relative_humidity_pct) END AS r2
FROM dedup WHERE isfinite(max_stress_mpa) AND isfinite(relative_humidity_pct)
GROUP BY pellet_id
HAVING count(*) >= 20 AND min(relative_humidity_pct) < max(relative_humidity_pct)"""
)


def stress_humidity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pellet batch, the least-squares line of max stress on humidity."""
    return properties.stress_humidity_fit(_clean(spark, tables_dir))


TOP_PELLETS_BY_TESTS_SQL = (
    "WITH"
    + _DEDUP_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY specimens DESC, pellet_id) AS INTEGER) AS rank, pellet_id, specimens, files
FROM (SELECT pellet_id, count(*) AS specimens, count(DISTINCT source_file) AS files FROM dedup GROUP BY pellet_id)
ORDER BY specimens DESC, pellet_id LIMIT 20"""
)


def top_pellets_by_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty pellet batches with the most tested specimens."""
    return properties.top_pellets(_clean(spark, tables_dir))


#: Entries of a test that are typed in or tell its conditions.
TEST_ENTRIES = [
    "source_file",
    "pellet_id",
    "extrusion_id",
    "test_direction",
    "sample_thickness_mm",
    "relative_humidity_pct",
    "user_initials",
]


def column_dependencies(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Which entries of a test determine others?  The rows that break this are likely typing errors.

    Writes those rows, with the dependency that each breaks, to
    ``<target>/breaking_rows``.  ``target`` is a new folder; by default, one
    under the shared checkpoint folder.
    """
    clean = staged(_clean(spark, tables_dir), "clean")
    counts = dependencies.value_counts(clean, TEST_ENTRIES)
    found = dependencies.find_dependencies(counts, TEST_ENTRIES)
    wrong = dependencies.breaking_rows(clean, counts, TEST_ENTRIES, found)
    wrong.write.parquet(storage.join(target or new_run_dir(spark, "dependencies"), "breaking_rows"))
    schema = "determinant array<string>, dependent string, counted long, breaking long"
    return spark.createDataFrame([(list(d.determinant), d.dependent, d.counted, d.breaking) for d in found], schema)


REPEATED_LOADS_SQL = """
WITH c AS (
  SELECT source_file, processed_at, count(*) AS copies FROM results_history
  GROUP BY sample, youngs_modulus_mpa, offset_yield_mpa, max_load_n, max_stress_mpa, break_pct,
           toughness_mpa, timestamp_start, pellet_id, extrusion_id, test_direction, sample_number,
           sample_thickness_mm, relative_humidity_pct, notes, user_initials, source_file, processed_at
), l AS (
  SELECT source_file, processed_at, sum(copies) AS rows, sum(copies - 1) AS extra FROM c GROUP BY 1, 2
)
SELECT source_file, count(*) AS loads, min(processed_at) AS first_loaded_at, max(processed_at) AS last_loaded_at,
       list(rows ORDER BY processed_at) AS rows_per_load, CAST(sum(extra) AS BIGINT) AS duplicated_rows
FROM l GROUP BY source_file HAVING count(*) >= 2"""


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files loaded more than once, with each load's time and row count."""
    return results.repeated_loads(_history(spark, tables_dir))


APPROX_DISTINCT_PELLETS_MONTHLY_SQL = """
SELECT strftime(processed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rows,
       count(DISTINCT pellet_id) AS pellets
FROM results_history GROUP BY 1"""


def approx_distinct_pellets_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct pellet batches per month of loading (HyperLogLog++)."""
    df = _history(spark, tables_dir)
    return df.groupBy(utc_month(F.col("processed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("pellet_id", 0.01).alias("pellets"),
    )


def approx_stress_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of max stress per pellet and direction."""
    return properties.stress_quantiles(_clean(spark, tables_dir))
