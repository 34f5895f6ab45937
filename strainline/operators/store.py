"""Reports over the object listing and the notification stream.

Aggregations combine map-side; joins are on object keys, where adaptive
skew handling splits a hot key on the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.text import base_name
from strainline.functions.time import seconds_between, utc_hour_start
from strainline.operators.asof import with_latest
from strainline.sources import folders as fl
from strainline.sources.events import DELETE, EVENT_COLUMNS, FINALIZE, names_object
from strainline.workspace import staged


def scope_census(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Every stored object classed as processed, failed, waiting, ignored or unwatched."""
    df = fl.attach_folders(listing, folders, how="left")
    name = F.col("name")

    def hit(prefix_field: str) -> Column:
        return F.get(F.filter(F.coalesce("_folders", F.array()), lambda f: name.startswith(f[prefix_field])), 0)

    processed, failed, watch = hit("processed_prefix"), hit("failed_prefix"), hit("watch_prefix")
    is_csv = fl.is_csv_name(name)
    scope_class = (
        F.when(processed.isNotNull(), "processed")
        .when(failed.isNotNull(), "failed")
        .when(watch.isNotNull() & is_csv, "waiting")
        .when(watch.isNotNull(), "ignored")
        .otherwise("unwatched")
    )
    folder_id = F.coalesce(processed["folder_id"], failed["folder_id"], watch["folder_id"])
    rest = F.substring(name, F.length(watch["watch_prefix"]) + 1, 1 << 30)
    in_sub = (scope_class == "waiting") & (F.instr(rest, "/") > 0)
    return df.select(
        "bucket",
        "name",
        folder_id.alias("folder_id"),
        scope_class.alias("scope_class"),
        F.coalesce(in_sub, F.lit(False)).alias("in_subfolder"),
    )


def duplicate_content_groups(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with their group's first member.

    Every file is hashed where it is read, and grouped by SHA-256 and length of
    its content, so that only these short keys are shuffled.
    """
    keyed = files.filter(F.col("size") > 0).select(
        "bucket", "source_file", F.sha2("content", 256).alias("_h"), F.length("content").alias("_n")
    )
    keyed = staged(keyed, "hashes")
    groups = (
        keyed.groupBy("_h", "_n")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct("bucket", "source_file")).alias("_first"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_h", "_n"]).select(
        "bucket",
        "source_file",
        F.col("_first.bucket").alias("group_bucket"),
        F.col("_first.source_file").alias("group_file"),
        "group_size",
    )


def destination_collisions(manifest: DataFrame) -> DataFrame:
    """Destinations that several files would be moved to; the last in name order survives."""
    names = staged(manifest.select("bucket", "moved_to", "source_file"), "destinations")
    shared = names.groupBy("bucket", "moved_to").agg(F.count(F.lit(1)).alias("n_sources")).filter("n_sources > 1")
    return (
        names.join(shared, ["bucket", "moved_to"])
        .groupBy("bucket", "moved_to", "n_sources")
        .agg(F.sort_array(F.collect_list("source_file")).alias("sources"))
        .select("bucket", "moved_to", "n_sources", "sources")
        .withColumn("survivor", F.element_at("sources", -1))
    )


def reconcile(listing: DataFrame, folders: DataFrame, results: DataFrame) -> DataFrame:
    """Stored reports against loaded rows, per watch folder and base name.

    A move keeps only these two, so they tie a report to its rows wherever it
    lies now.  Both sides are counted apart and then added up, so a name with
    many rows is never joined.
    """
    stored = scope_census(listing, folders).filter(
        F.col("scope_class").isin("waiting", "processed", "failed") & fl.is_csv_name(F.col("name"))
    )
    keys = ["folder_id", "base_name"]
    classes = ["waiting", "processed", "failed"]
    files = stored.groupBy("folder_id", base_name(F.col("name")).alias("base_name")).agg(
        *[F.count_if(F.col("scope_class") == c).alias(c) for c in classes], F.lit(0).cast("long").alias("loaded_rows")
    )
    loads = results.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    rows = fl.folders_of_names(loads, folders).select(
        "folder_id",
        base_name(F.col("source_file")).alias("base_name"),
        *[F.lit(0).cast("long").alias(c) for c in classes],
        "loaded_rows",
    )
    both = files.unionByName(rows).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in [*classes, "loaded_rows"]])
    unloaded = F.col("loaded_rows") == 0
    return both.withColumn(
        "finding",
        F.when((F.col("processed") > 0) & unloaded, "rows_missing")
        .when((F.col("processed") > 0) | unloaded, "consistent")
        .when(F.col("failed") > 0, "loaded_but_rejected")
        .when(F.col("waiting") > 0, "loaded_but_waiting")
        .otherwise("report_missing"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; redelivered copies are identical rows."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def superseded_events(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Finalize notices whose object version is no longer stored: overwritten or gone."""
    fin = distinct_events(events.filter((F.col("event_type") == FINALIZE) & names_object()))
    stored = listing.select("bucket", "name", F.col("generation").alias("_stored"))
    joined = fin.join(stored, ["bucket", "name"], "left")
    current = F.coalesce(F.col("_stored") == F.col("generation"), F.lit(False))
    return joined.filter(~current).select(
        "event_id",
        "bucket",
        "name",
        "generation",
        F.when(F.col("_stored").isNotNull(), "overwritten").otherwise("gone").alias("status"),
    )


def deciding_event_key() -> Column:
    """Order of precedence between events of one object: generation, time, delete last."""
    return F.struct(
        F.col("generation"),
        F.col("event_time"),
        (F.col("event_type") == DELETE).alias("_is_delete"),
        F.col("event_type"),
    )


def object_state(events: DataFrame) -> DataFrame:
    """Which objects exist, and at which version, from notifications alone."""
    valid = distinct_events(events.filter(names_object() & F.col("generation").isNotNull()))
    latest = valid.groupBy("bucket", "name").agg(F.max(deciding_event_key()).alias("_d"))
    return latest.select(
        "bucket",
        "name",
        F.col("_d.generation").alias("generation"),
        F.col("_d.event_type").alias("event_type"),
        (F.col("_d.event_type") != DELETE).alias("exists"),
        F.col("_d.event_time").alias("last_event_time"),
    )


def unnotified_files(waiting: DataFrame, events: DataFrame) -> DataFrame:
    """Waiting reports that no finalize notice of their exact version announced."""
    fin = events.filter(F.col("event_type") == FINALIZE).select("bucket", "name", "generation")
    return waiting.join(fin, ["bucket", "name", "generation"], "left_anti").select(
        "bucket", "name", "generation", "updated"
    )


def delivery_lag(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hourly publish lag after the change: count, exact max, approximate p50 and p95."""
    df = distinct_events(events).withColumns(
        {
            "hour_start": utc_hour_start(F.col("event_time")),
            "_lag": seconds_between(F.col("publish_time"), F.col("event_time")),
        }
    )
    q = F.percentile_approx("_lag", [0.5, 0.95], accuracy)
    return (
        df.groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("n"), F.max("_lag").alias("max_lag"), q.alias("_q"))
        .select("hour_start", "n", "max_lag", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p95_lag"))
    )


def destination(prefix: Column, source_file: Column) -> Column:
    """Routing target: a prefix plus the object's base name (subfolders flattened)."""
    return F.concat(prefix, base_name(source_file))


def versions_at_load(results: DataFrame, events: DataFrame, folders: DataFrame, listing: DataFrame) -> DataFrame:
    """Each past load with the version of its report that was stored at that moment.

    A load names its report without a bucket, so it is looked up in each bucket
    that has a watch folder around the name.
    """
    loads = results.select("source_file", "processed_at").distinct()
    names = fl.folders_of_names(loads.select("source_file").distinct(), folders.select("watch_prefix", "bucket"))
    loads = loads.join(names.select("source_file", "bucket").distinct(), "source_file", "left")
    notices = events.filter(names_object() & F.col("generation").isNotNull()).withColumnRenamed("name", "source_file")
    known = with_latest(loads, "processed_at", notices, "event_time", deciding_event_key(), ["bucket", "source_file"])
    stored = ~F.col("fact._is_delete")
    known = known.select(
        "source_file",
        "processed_at",
        "bucket",
        F.when(F.col("fact").isNull(), "unknown").when(stored, "stored").otherwise("deleted").alias("status"),
        F.when(stored, F.col("fact.generation")).alias("generation"),
    )
    listed = listing.select("bucket", F.col("name").alias("source_file"), "generation", F.lit(True).alias("_listed"))
    return known.join(listed, ["bucket", "source_file", "generation"], "left").select(
        "source_file", "processed_at", "bucket", "status", "generation",
        F.when(F.col("status") == "stored", F.coalesce("_listed", F.lit(False))).alias("still_listed"),
    )


def move_pairs(events: DataFrame, folders: DataFrame) -> DataFrame:
    """Each deletion in a watch folder with the copy that was made of the report before it.

    The copy has the report's base name in the processed or failed folder, and
    is the latest one between the upload of the deleted version and its deletion.
    """
    version = ["bucket", "name", "generation"]
    valid = events.filter(names_object() & F.col("generation").isNotNull())
    copies = valid.filter(F.col("event_type") == FINALIZE)
    uploads = copies.groupBy(*version).agg(F.min("event_time").alias("uploaded_at"))
    deletions = valid.filter(F.col("event_type") == DELETE).groupBy(*version).agg(F.min("event_time").alias("deleted_at"))

    around = F.filter("_folders", lambda f: F.col("name").startswith(f["watch_prefix"]) & fl.stream_scope(F.col("name"), f))
    places = F.flatten(F.transform(around, lambda f: F.array(f["processed_prefix"], f["failed_prefix"])))
    deletions = fl.attach_folders(deletions, folders).withColumn("_place", F.explode(F.array_distinct(places)))
    deletions = deletions.join(uploads, version, "left").select(
        *version, "deleted_at", "uploaded_at", F.concat("_place", base_name(F.col("name"))).alias("moved_to")
    )
    found = with_latest(
        deletions, "deleted_at", copies.withColumnRenamed("name", "moved_to"), "event_time",
        F.struct("event_time", "generation"), ["bucket", "moved_to"], "copy",
    )
    made = F.col("copy").isNotNull() & (F.col("copy.event_time") >= F.coalesce("uploaded_at", "copy.event_time"))
    order = F.struct(
        (-F.unix_micros("copy.event_time")).alias("time"), (-F.col("copy.generation")).alias("version"), "moved_to", "copy"
    )
    best = found.groupBy(*version, "deleted_at").agg(F.min(F.when(made, order)).alias("_best"))
    return best.select(
        *version,
        "deleted_at",
        F.col("_best.moved_to").alias("moved_to"),
        F.col("_best.copy.generation").alias("copy_generation"),
        F.col("_best.copy.event_time").alias("copied_at"),
        seconds_between(F.col("deleted_at"), F.col("_best.copy.event_time")).alias("seconds"),
    )
