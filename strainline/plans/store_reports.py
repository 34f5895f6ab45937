"""Jobs of ``(spark, tables_dir)`` over the object listing and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.operators import results, store
from strainline.sources import events as ev
from strainline.sources import folders as fl
from strainline.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def filter_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications naming both a bucket and an object."""
    (events,) = _tables(spark, tables_dir, "arrival_events")
    return ev.filter_valid_events(events)


def filter_watch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid notifications about objects the arrival stream should ingest."""
    events, folders = _tables(spark, tables_dir, "arrival_events", "watch_folders")
    return ev.filter_watch_scope(events, folders)


def scope_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored object classed by where it sits relative to the watch folders."""
    listing, folders = _tables(spark, tables_dir, "report_files", "watch_folders")
    return store.scope_census(listing, folders)


def superseded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalize notices whose version is no longer stored: overwritten or gone."""
    events, listing = _tables(spark, tables_dir, "arrival_events", "report_files")
    return store.superseded_events(events, listing)


def object_state_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing objects and their versions rebuilt from notifications alone (batch form)."""
    (events,) = _tables(spark, tables_dir, "arrival_events")
    return store.object_state(events)


def _waiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects in the arrival stream's scope."""
    listing, folders = _tables(spark, tables_dir, "report_files", "watch_folders")
    return fl.attach_folders(listing, folders).filter(fl.stream_folder(F.col("name")).isNotNull()).drop("_folders")


def unnotified_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting reports no finalize notice announced; only a backfill will take them."""
    (events,) = _tables(spark, tables_dir, "arrival_events")
    return store.unnotified_files(_waiting(spark, tables_dir), events)


def event_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly notification lag: count, max, approximate median and 95th percentile."""
    (events,) = _tables(spark, tables_dir, "arrival_events")
    return store.delivery_lag(events)


def loaded_but_waiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting reports whose name already has rows in the results table."""
    (history,) = _tables(spark, tables_dir, "results_history")
    loads = results.load_summary(history)
    waiting = _waiting(spark, tables_dir)
    return waiting.join(loads, waiting["name"] == loads["source_file"]).select(
        "bucket",
        "name",
        "updated",
        "last_loaded_at",
        "loaded_rows",
        (F.col("updated") > F.col("last_loaded_at")).alias("reupload"),
    )


def reconcile_store_and_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which archived reports have no rows, and which loaded rows have no accepted report?"""
    return store.reconcile(*_tables(spark, tables_dir, "report_files", "watch_folders", "results_history"))


def object_version_at_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of a report did each past load read, and is it still stored?"""
    return store.versions_at_load(
        *_tables(spark, tables_dir, "results_history", "arrival_events", "watch_folders", "report_files")
    )


def move_notice_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long does a move take from copy to delete, and what was deleted without a copy? (batch form)"""
    return store.move_pairs(*_tables(spark, tables_dir, "arrival_events", "watch_folders"))


FILTER_VALID_EVENTS_SQL = """
SELECT event_id, event_type, bucket, name, generation, event_time, publish_time
FROM arrival_events
WHERE bucket IS NOT NULL AND length(bucket) > 0 AND name IS NOT NULL AND length(name) > 0"""

FILTER_WATCH_SCOPE_SQL = """
SELECT e.event_id, e.event_type, e.bucket, e.name, e.generation, e.event_time, e.publish_time, f.folder_id
FROM arrival_events e JOIN watch_folders f ON e.bucket = f.bucket
WHERE length(e.bucket) > 0 AND length(e.name) > 0
  AND starts_with(e.name, f.watch_prefix)
  AND NOT starts_with(e.name, f.processed_prefix) AND NOT starts_with(e.name, f.failed_prefix)
  AND suffix(lower(e.name), '.csv')"""

SCOPE_CENSUS_SQL = """
WITH m AS (
  SELECT r.bucket, r.name,
    (SELECT min(folder_id) FROM watch_folders f WHERE f.bucket = r.bucket AND starts_with(r.name, f.processed_prefix)) AS p,
    (SELECT min(folder_id) FROM watch_folders f WHERE f.bucket = r.bucket AND starts_with(r.name, f.failed_prefix)) AS fl,
    (SELECT min(folder_id) FROM watch_folders f WHERE f.bucket = r.bucket AND starts_with(r.name, f.watch_prefix)) AS w,
    (SELECT min(watch_prefix) FROM watch_folders f WHERE f.bucket = r.bucket AND starts_with(r.name, f.watch_prefix)) AS wp
  FROM report_files r
)
SELECT bucket, name, coalesce(p, fl, w) AS folder_id,
  CASE WHEN p IS NOT NULL THEN 'processed' WHEN fl IS NOT NULL THEN 'failed'
       WHEN w IS NOT NULL AND suffix(lower(name), '.csv') THEN 'waiting'
       WHEN w IS NOT NULL THEN 'ignored' ELSE 'unwatched' END AS scope_class,
  (p IS NULL AND fl IS NULL AND w IS NOT NULL AND suffix(lower(name), '.csv')
   AND strpos(substr(name, length(wp) + 1), '/') > 0) AS in_subfolder
FROM m"""

SUPERSEDED_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, bucket, name, generation FROM arrival_events
  WHERE event_type = 'OBJECT_FINALIZE' AND length(bucket) > 0 AND length(name) > 0
)
SELECT e.event_id, e.bucket, e.name, e.generation,
       CASE WHEN r.name IS NOT NULL THEN 'overwritten' ELSE 'gone' END AS status
FROM e LEFT JOIN report_files r ON e.bucket = r.bucket AND e.name = r.name
WHERE r.generation IS NULL OR e.generation IS NULL OR r.generation <> e.generation"""

OBJECT_STATE_FROM_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM arrival_events
  WHERE length(bucket) > 0 AND length(name) > 0 AND generation IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, name
      ORDER BY generation DESC, event_time DESC, (event_type = 'OBJECT_DELETE') DESC, event_type DESC) AS k
  FROM e
)
SELECT bucket, name, generation, event_type, event_type <> 'OBJECT_DELETE' AS "exists",
       event_time AS last_event_time
FROM r WHERE k = 1"""

UNNOTIFIED_FILES_SQL = """
SELECT r.bucket, r.name, r.generation, r.updated
FROM report_files r JOIN watch_folders f ON r.bucket = f.bucket
WHERE starts_with(r.name, f.watch_prefix) AND NOT starts_with(r.name, f.processed_prefix)
  AND NOT starts_with(r.name, f.failed_prefix) AND suffix(lower(r.name), '.csv')
  AND NOT EXISTS (SELECT 1 FROM arrival_events e WHERE e.event_type = 'OBJECT_FINALIZE'
                  AND e.bucket = r.bucket AND e.name = r.name AND e.generation = r.generation)"""

LOADED_BUT_WAITING_SQL = """
WITH l AS (
  SELECT source_file, max(processed_at) AS last_loaded_at FROM results_history GROUP BY source_file
), c AS (
  SELECT h.source_file, l.last_loaded_at, count(*) AS loaded_rows
  FROM results_history h JOIN l ON h.source_file = l.source_file AND h.processed_at = l.last_loaded_at
  GROUP BY 1, 2
)
SELECT r.bucket, r.name, r.updated, c.last_loaded_at, c.loaded_rows, r.updated > c.last_loaded_at AS reupload
FROM report_files r JOIN watch_folders f ON r.bucket = f.bucket JOIN c ON c.source_file = r.name
WHERE starts_with(r.name, f.watch_prefix) AND NOT starts_with(r.name, f.processed_prefix)
  AND NOT starts_with(r.name, f.failed_prefix) AND suffix(lower(r.name), '.csv')"""

RECONCILE_STORE_AND_RESULTS_SQL = (
    "WITH census AS ("
    + SCOPE_CENSUS_SQL
    + """),
parts AS (
  SELECT folder_id, regexp_extract(name, '[^/]*$') AS base_name, (scope_class = 'waiting')::INT AS w,
         (scope_class = 'processed')::INT AS p, (scope_class = 'failed')::INT AS f, 0 AS l
  FROM census WHERE scope_class IN ('waiting', 'processed', 'failed') AND suffix(lower(name), '.csv')
  UNION ALL
  SELECT folder_id, regexp_extract(source_file, '[^/]*$'), 0, 0, 0, 1
  FROM results_history JOIN watch_folders ON starts_with(source_file, watch_prefix)
)
SELECT folder_id, base_name, sum(w)::BIGINT AS waiting, sum(p)::BIGINT AS processed, sum(f)::BIGINT AS failed,
       sum(l)::BIGINT AS loaded_rows,
       CASE WHEN sum(p) > 0 AND sum(l) = 0 THEN 'rows_missing'
            WHEN sum(p) > 0 OR sum(l) = 0 THEN 'consistent'
            WHEN sum(f) > 0 THEN 'loaded_but_rejected'
            WHEN sum(w) > 0 THEN 'loaded_but_waiting' ELSE 'report_missing' END AS finding
FROM parts GROUP BY folder_id, base_name"""
)

OBJECT_VERSION_AT_LOAD_SQL = """
WITH l AS (
  SELECT DISTINCT h.source_file, h.processed_at, f.bucket
  FROM results_history h LEFT JOIN watch_folders f ON starts_with(h.source_file, f.watch_prefix)
),
e AS (
  SELECT l.*, e.generation, e.event_type, row_number() OVER (PARTITION BY l.source_file, l.processed_at, l.bucket
           ORDER BY e.generation DESC, e.event_time DESC, (e.event_type = 'OBJECT_DELETE') DESC) AS k
  FROM l JOIN arrival_events e ON e.bucket = l.bucket AND e.name = l.source_file AND e.event_time <= l.processed_at
  WHERE e.generation IS NOT NULL
)
SELECT l.source_file, l.processed_at, l.bucket,
       CASE WHEN e.k IS NULL THEN 'unknown' WHEN event_type = 'OBJECT_DELETE' THEN 'deleted' ELSE 'stored' END AS status,
       CASE WHEN event_type <> 'OBJECT_DELETE' THEN e.generation END AS generation,
       CASE WHEN event_type <> 'OBJECT_DELETE' THEN EXISTS (
         SELECT 1 FROM report_files r
         WHERE r.bucket = l.bucket AND r.name = l.source_file AND r.generation = e.generation) END AS still_listed
FROM l LEFT JOIN e ON e.source_file = l.source_file AND e.processed_at = l.processed_at AND e.bucket = l.bucket AND k = 1"""

MOVE_NOTICE_PAIRS_SQL = """
WITH v AS (
  SELECT DISTINCT bucket, name, generation, event_type, event_time FROM arrival_events
  WHERE bucket <> '' AND name <> '' AND generation IS NOT NULL
),
d AS (
  SELECT bucket, name, generation, min(event_time) AS deleted_at FROM v WHERE event_type = 'OBJECT_DELETE' GROUP BY ALL
),
places AS (
  SELECT d.*, unnest([processed_prefix, failed_prefix]) || regexp_extract(name, '[^/]*$') AS place,
         (SELECT min(event_time) FROM v WHERE v.bucket = d.bucket AND v.name = d.name AND v.generation = d.generation
            AND event_type = 'OBJECT_FINALIZE') AS uploaded_at
  FROM d JOIN watch_folders f ON f.bucket = d.bucket AND starts_with(name, watch_prefix)
    AND NOT starts_with(name, processed_prefix) AND NOT starts_with(name, failed_prefix) AND suffix(lower(name), '.csv')
),
c AS (
  SELECT p.*, v.name AS moved_to, v.generation AS copy_generation, v.event_time AS copied_at,
         row_number() OVER (PARTITION BY p.bucket, p.name, p.generation
                            ORDER BY v.event_time DESC NULLS LAST, v.generation DESC, v.name) AS k
  FROM places p LEFT JOIN v ON v.bucket = p.bucket AND v.name = p.place AND v.event_type = 'OBJECT_FINALIZE'
    AND v.event_time <= deleted_at AND v.event_time >= coalesce(uploaded_at, v.event_time)
)
SELECT bucket, name, generation, deleted_at, moved_to, copy_generation, copied_at,
       (epoch_us(deleted_at) - epoch_us(copied_at)) / 1e6 AS seconds
FROM c WHERE k = 1"""
