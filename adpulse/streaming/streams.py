"""Structured Streaming versions of the view, yield, currency and acceptance reports.

Sources are file streams over folders (or globs) where new Parquet files of a
log table land. State lives in the checkpoint, so a stopped query restarts
where it left off without losing or repeating rows.

Aggregates are additive (counts and sums), so they keep no streaming state:
each micro-batch aggregates its own rows and writes those partial totals to
<out>/changes/batch_id=<n>, overwriting that folder, so a replayed batch
rewrites identical files. The current result sums the partial totals of every
group. No row is ever dropped for arriving late, and no state grows with the
number of groups. Every `compact_every` batches the sink also stores the
running totals as <out>/snapshots/through=<n> and then marks them complete
under <out>/marks/through=<n>; readers start from the newest complete snapshot
and read only the change folders after it, so reading cost follows the number
of groups, not the number of batches. Change folders at or before a marked
snapshot are no longer read and can go to the storage's own retention. Views
are deduplicated against the stored table itself, so the result does not
depend on the order in which files arrive, and a replayed batch rewrites only
its own folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.functions.columns import (
    IMPRESSION_SOURCES,
    currency_type,
    spend,
    utc_date,
)
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import run_folder
from adpulse.sources.lines import is_missing_path
from adpulse.sources.tables import read_table, table_path

VIEW_KEYS = ("ad_view_id", "udid", "offer_id", "time")


def stream_of(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def table_stream_path(root: str, name: str) -> str:
    """A file-stream path over one stored table (a file stream needs a folder or a glob)."""
    p = table_path(root, name)
    return p[:-1] + "[" + p[-1] + "]"


def _run(query_writer, checkpoint: str, once: bool):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


# Batches between two snapshots of a change log.
COMPACT_EVERY = 100


def changelog_writer(out: str, keys: Sequence[str], totals, compact_every: int | None = COMPACT_EVERY):
    """foreachBatch sink writing `totals(batch)` (partial counts and sums per group) for each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = totals(batch)
        part.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changelog(batch.sparkSession, out, keys, part.schema, batch_id)

    return write_batch


def compact_changelog(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType, through: int) -> None:
    """Store the running totals of every group as of batch `through`, then mark them complete.

    The snapshot is built from the newest complete snapshot before `through`, so a
    replayed batch rebuilds the same files; the mark is written last, so readers
    never start from a snapshot that is still being written.
    """
    current = running_totals(spark, out, keys, schema, through=through)
    current.write.mode("overwrite").parquet(f"{out}/snapshots/through={through}")
    spark.range(1).select(F.lit(True).alias("complete")).write.mode("overwrite").parquet(
        f"{out}/marks/through={through}"
    )


def _newest_mark(spark: SparkSession, out: str, before: int | None) -> int | None:
    try:
        marks = spark.read.parquet(f"{out}/marks")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if before is not None:
        marks = marks.where(F.col("through") < before)
    return marks.agg(F.max("through")).first()[0]


def running_totals(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType,
                   through: int | None = None) -> DataFrame:
    """Sum of the partial totals of every group written by a change-log sink (up to batch `through`).

    A measure stays null for a group whose every partial total is null.
    """
    fields = [f.name for f in schema.fields if f.name not in keys]
    with_batch = StructType(list(schema.fields)).add("batch_id", "long")
    try:
        changes = spark.read.schema(with_batch).option("basePath", f"{out}/changes").parquet(f"{out}/changes")
    except AnalysisException as error:  # the stream has not finished a batch yet
        if not is_missing_path(error):
            raise
        changes = spark.createDataFrame([], with_batch)
    mark = _newest_mark(spark, out, through)
    if through is not None:
        changes = changes.where(F.col("batch_id") <= through)
    parts = changes.drop("batch_id")
    if mark is not None:
        base = spark.read.schema(schema).parquet(f"{out}/snapshots/through={mark}")
        parts = changes.where(F.col("batch_id") > mark).drop("batch_id").unionByName(base)
    return parts.groupBy(*keys).agg(*[F.sum(f).alias(f) for f in fields])


# ---------------------------------------------------------------- views, deduplicated

# A repeat arrives within this many days after the view's event day.
REPEAT_ARRIVAL_DAYS = 3


def _null_safe_keys(left: DataFrame, right: DataFrame) -> F.Column:
    cond = None
    for k in VIEW_KEYS:
        c = left[k].eqNullSafe(right["s_" + k])
        cond = c if cond is None else cond & c
    return cond


def new_views_writer(table: str, schema: StructType):
    """foreachBatch sink that appends only views not stored yet, whatever the batch order.

    Each batch is deduplicated, then anti-joined (nulls equal) against the stored
    views of earlier batches whose arrival day can hold a copy: event days of the
    batch up to REPEAT_ARRIVAL_DAYS later, a partition-pruned read. New rows go to
    day=<d>/batch_id=<n> folders with dynamic overwrite, so a replayed batch
    rewrites exactly its own folders.
    """
    stored_schema = StructType(schema.fields + [StructType().add("batch_id", "long").fields[0]])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts_type = batch.schema["time"].dataType.typeName()
        # Of several copies the smallest by all columns stays, so a replayed batch stores the same one on the same day.
        copy = F.struct("day", *(c for c in batch.columns if c != "day"))
        rows = batch.groupBy(*VIEW_KEYS).agg(F.min(copy).alias("copy")).select(*(F.col("copy")[c].alias(c) for c in batch.columns))
        # the day window of the batch: a scan of its time column, no shuffle
        ev_day = utc_date("time", ts_type)
        lo, hi, null_times = batch.agg(
            F.min(ev_day), F.max(ev_day), F.count_if(F.col("time").isNull())
        ).first()
        try:
            stored = spark.read.schema(stored_schema).parquet(table)
        except AnalysisException as error:  # nothing stored yet
            if not is_missing_path(error):
                raise
            stored = None
        if stored is not None and (lo is not None or null_times):
            window = F.lit(False)
            if lo is not None:
                window = F.col("day").between(F.lit(lo), F.date_add(F.lit(hi), REPEAT_ARRIVAL_DAYS))
            if null_times:
                window = window | F.col("time").isNull()
            seen = (
                stored.where((F.col("batch_id") < batch_id) & window)
                .select(*[F.col(k).alias("s_" + k) for k in VIEW_KEYS])
                .distinct()
            )
            rows = rows.join(seen, _null_safe_keys(rows, seen), "left_anti")
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table)
        )

    return write_batch


def run_views_dedup(spark: SparkSession, source: str, schema: StructType, out: str, once: bool = True, files_per_batch=None):
    writer = (
        stream_of(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(new_views_writer(f"{out}/views", schema))
    )
    return _run(writer, f"{out}/checkpoint", once)


def stored_views(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    stored_schema = StructType(schema.fields + [StructType().add("batch_id", "long").fields[0]])
    try:
        return spark.read.schema(stored_schema).parquet(f"{out}/views").select(*schema.fieldNames())
    except AnalysisException as error:  # the stream has stored nothing
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def stream_views_dedup(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "ad_views").schema
    out = run_folder(spark, "stream_views_dedup")
    run_views_dedup(spark, table_stream_path(root, "ad_views"), schema, out)
    return stored_views(spark, out, schema)


# ---------------------------------------------------------------- yield per offer and event day

YIELD_KEYS = ("event_day", "offer_id")


def offer_yield_events(views: DataFrame, actions: DataFrame) -> DataFrame:
    """Impression and conversion rows of the two event streams, with their UTC event day."""

    def side(df: DataFrame, is_view: bool) -> DataFrame:
        ts_type = df.schema["time"].dataType.typeName()
        amount = F.lit(None).cast("long") if is_view else F.col("advertiser_amount")
        return df.select(
            utc_date("time", ts_type).alias("event_day"),
            "offer_id",
            F.lit(is_view).alias("is_view"),
            amount.alias("amount"),
        )

    v = side(views.where(F.col("source").isin(*IMPRESSION_SOURCES)), True)
    return v.unionByName(side(actions, False))


def offer_yield_totals(events: DataFrame) -> DataFrame:
    """Impressions, conversions and advertiser amount per (event day, offer)."""
    return events.groupBy(*YIELD_KEYS).agg(
        F.count_if(F.col("is_view")).alias("impressions"),
        F.count_if(~F.col("is_view")).alias("conversions"),
        F.sum("amount").alias("amount"),
    )


def run_offer_yield(spark, views_source, views_schema, actions_source, actions_schema, out, once=True, files_per_batch=None,
                    compact_every=COMPACT_EVERY):
    events = offer_yield_events(
        stream_of(spark, views_source, views_schema, files_per_batch),
        stream_of(spark, actions_source, actions_schema, files_per_batch),
    )
    writer = events.writeStream.foreachBatch(changelog_writer(out, YIELD_KEYS, offer_yield_totals, compact_every))
    return _run(writer, f"{out}/checkpoint", once)


def offer_yield_result(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType().add("event_day", "date").add("offer_id", "string").add(
        "impressions", "long").add("conversions", "long").add("amount", "long")
    g = running_totals(spark, out, YIELD_KEYS, schema)
    return g.select(
        *YIELD_KEYS,
        F.coalesce("impressions", F.lit(0).cast("long")).alias("impressions"),
        F.coalesce("conversions", F.lit(0).cast("long")).alias("conversions"),
        F.coalesce(spend("amount"), F.lit(0.0)).alias("spend"),
    )


def stream_offer_yield(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_offer_yield")
    run_offer_yield(
        spark,
        table_stream_path(root, "ad_views"), read_table(spark, root, "ad_views").schema,
        table_stream_path(root, "ad_actions"), read_table(spark, root, "ad_actions").schema,
        out,
    )
    return offer_yield_result(spark, out)


# ---------------------------------------------------------------- daily SDK views per app and currency type

CURRENCY_KEYS = ("day", "app_id", "app_name", "partner_id", "partner_name", "currency_type")


def sdk_app_views(views: DataFrame, app_partners: DataFrame, currencies: DataFrame,
                  sdk_version: str = "11.2.0", platform: str = "android") -> DataFrame:
    """Views of one SDK version on one platform with their app and currency type (stream-static joins)."""
    apps = bounded_broadcast(
        app_partners.where(F.col("app_platform") == platform).select(
            "app_id", "app_name", "partner_id", "partner_name"
        )
    )
    cur = bounded_broadcast(
        currencies.select("currency_id", currency_type("callback_url").alias("currency_type"))
    )
    return (
        views.where(F.col("library_version") == sdk_version)
        .join(apps, "app_id")
        .join(cur, "currency_id")
        .select(*CURRENCY_KEYS, "udid")
    )


def currency_view_totals(rows: DataFrame) -> DataFrame:
    """Views with a device per partition day, app and currency type."""
    return rows.groupBy(*CURRENCY_KEYS).agg(F.count("udid").alias("views"))


def run_currency_views(spark, source, schema, app_partners, currencies, out, once=True, files_per_batch=None,
                       compact_every=COMPACT_EVERY):
    rows = sdk_app_views(stream_of(spark, source, schema, files_per_batch), app_partners, currencies)
    writer = rows.writeStream.foreachBatch(changelog_writer(out, CURRENCY_KEYS, currency_view_totals, compact_every))
    return _run(writer, f"{out}/checkpoint", once)


def currency_views_result(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType().add("day", "date")
    for k in CURRENCY_KEYS[1:]:
        schema = schema.add(k, "string")
    schema = schema.add("views", "long")
    return running_totals(spark, out, CURRENCY_KEYS, schema)


def stream_currency_views(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_currency_views")
    run_currency_views(
        spark, table_stream_path(root, "ad_views"), read_table(spark, root, "ad_views").schema,
        read_table(spark, root, "app_partners"), read_table(spark, root, "currencies"), out,
    )
    return currency_views_result(spark, out)


# ---------------------------------------------------------------- running 2.0 acceptance

ACCEPT_KEYS = ("etl_date", "offer_id")


def acceptance_totals(decisions: DataFrame) -> DataFrame:
    """Logged 'true' and 'false' decisions with a request id per load day and offer."""
    is_true = F.col("accepted") == "true"
    is_false = F.col("accepted") == "false"
    has_id = F.col("avi").isNotNull()
    return decisions.where(is_true | is_false).groupBy(*ACCEPT_KEYS).agg(
        F.count_if(is_true & has_id).alias("accepted_requests"),
        F.count_if(is_false & has_id).alias("rejected_requests"),
    )


def run_acceptance(spark, source, schema, out, once=True, files_per_batch=None, compact_every=COMPACT_EVERY):
    rows = stream_of(spark, source, schema, files_per_batch).select(*ACCEPT_KEYS, "avi", "accepted")
    writer = rows.writeStream.foreachBatch(changelog_writer(out, ACCEPT_KEYS, acceptance_totals, compact_every))
    return _run(writer, f"{out}/checkpoint", once)


def acceptance_result(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType().add("etl_date", "string").add("offer_id", "string").add(
        "accepted_requests", "long").add("rejected_requests", "long")
    g = running_totals(spark, out, ACCEPT_KEYS, schema)
    total = F.col("accepted_requests") + F.col("rejected_requests")
    return g.withColumn("accepted_ratio", F.try_divide(F.col("accepted_requests").cast("double"), total))


def stream_v2_acceptance(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_v2_acceptance")
    run_acceptance(
        spark, table_stream_path(root, "targeting_decisions"),
        read_table(spark, root, "targeting_decisions").schema, out,
    )
    return acceptance_result(spark, out)
