"""Streaming jobs: keep cleaned adverts and their summaries current as scrapes arrive.

Every job reads the advert table as a file stream, checkpoints its progress
below the session's output root and runs with an ``availableNow`` trigger:
it processes whatever is new since the last run and stops.  Run it again (on
a schedule, or after a crash) and it resumes from the checkpoint.

Sinks are idempotent so a replayed micro-batch leaves no duplicates:

* plain appends use Spark's file sink, whose commit log makes them
  exactly-once;
* fan-out to several tables uses ``foreachBatch`` and writes batch ``N`` to
  the folder ``batch_id=N``, overwriting it if the batch is replayed;
* running aggregates use complete output mode and publish a small result table
  each batch, while results built on the one before stay readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.missing import apply_missing_rules
from lotwise.operators import cleaning, recommend
from lotwise.operators.summaries import COUNT
from lotwise.plans.inputs import CLEANED_LISTINGS_WITH_SQL
from lotwise.session import checkpoint_path, path_exists, table_path
from lotwise.sources import versions
from lotwise.sources.tables import RAW_LISTING_SCHEMA, stream_table

# An advert scraped more than this long after its posting counts as late.
LATE_AFTER_DAYS = 30


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")




def advert_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Adverts as a stream, with the missing-value rules applied."""
    source = stream_table(spark, data_dir, "vehicle_listings", RAW_LISTING_SCHEMA, max_files_per_trigger)
    return apply_missing_rules(source)


def cleaned_schema(spark: SparkSession) -> T.StructType:
    """Schema of the cleaned adverts."""
    empty = spark.createDataFrame([], RAW_LISTING_SCHEMA)
    return cleaning.clean_listings(apply_missing_rules(empty)).schema


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(stored).parquet(path).select(*schema.fieldNames())


def _start(df: DataFrame, checkpoint: str, sink: Callable | None = None, path: str | None = None,
           mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def stream_cleaned_listings(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean adverts as they arrive; append cleaned rows and quarantine rejects.

    Returns the cleaned table accumulated so far.  Once every input file is
    processed it equals the batch cleaning of the whole table.
    """
    clean_path = table_path(spark, data_dir, "stream_cleaned_listings")
    reject_path = table_path(spark, data_dir, "stream_cleaning_rejects")

    # Each write scans the batch's files. Kept in memory, a large row group would be
    # one block of more than twice its stored size, which one task has to read.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaning.clean_listings(batch, drops=()).write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        cleaning.cleaning_rejects(batch).write.mode("overwrite").parquet(f"{reject_path}/batch_id={batch_id}")

    stream = cleaning.drop_columns(advert_stream(spark, data_dir, max_files_per_trigger), cleaning.UNUSED_COLUMNS)
    _run(_start(stream, checkpoint_path(spark, data_dir, "stream_cleaned_listings"), write_batch))
    return _read_batches(spark, clean_path, cleaned_schema(spark))


def stream_quarantined_listings(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the cleaning stream over what is new, then return its quarantine table.

    Both tables come from the same micro-batches, so after the run the
    quarantine holds exactly the adverts the batch cleaning rejects.
    """
    stream_cleaned_listings(spark, data_dir, max_files_per_trigger)
    return stream_rejected_listings(spark, data_dir)


def stream_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rejects written by :func:`stream_cleaned_listings`."""
    schema = T.StructType(
        [
            T.StructField("listing_id", T.LongType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return _read_batches(spark, table_path(spark, data_dir, "stream_cleaning_rejects"), schema)


def stream_unique_listings(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    repeat_horizon: str | None = None,
) -> DataFrame:
    """Drop repeated exports of an advert as they stream in.

    Seen advert ids are kept in the state store across batches, so a repeat
    is dropped however late it arrives.  ``repeat_horizon`` (for example
    ``"3 days"``) bounds that state instead: ids are forgotten once the
    ``scraped_at`` watermark has moved that far past them, which is exact as
    long as repeats arrive within the horizon.
    """
    stream = advert_stream(spark, data_dir, max_files_per_trigger)
    if repeat_horizon:
        unique = stream.withWatermark("scraped_at", repeat_horizon).dropDuplicatesWithinWatermark(
            ["listing_id"]
        )
    else:
        unique = stream.dropDuplicates(["listing_id"])
    path = table_path(spark, data_dir, "stream_unique_listings")
    _run(_start(unique, checkpoint_path(spark, data_dir, "stream_unique_listings"), path=path))
    schema = apply_missing_rules(spark.createDataFrame([], RAW_LISTING_SCHEMA)).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _publish_each_batch(root: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.replace_table(batch, root)

    return write_batch


def stream_state_prices(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean price and advert count per state, kept current from the stream."""
    cleaned = cleaning.clean_listings(advert_stream(spark, data_dir, max_files_per_trigger))
    running = (
        cleaned.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias(COUNT))
    )
    path = table_path(spark, data_dir, "stream_state_prices")
    sink = _publish_each_batch(path)
    _run(_start(running, checkpoint_path(spark, data_dir, "stream_state_prices"), sink, mode="complete"))
    return versions.current_table(spark, path, T.StructType.fromDDL("state string, price double, listing_count bigint"))


def stream_model_fit(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Recommender parameters kept current from the stream.

    The running states per model and manufacturer cover every model; each batch
    publishes the fit (the merged states, the cut to the most listed models and the
    rates), so the published table always matches a batch fit over everything seen
    so far.  :func:`streamed_fit` gives it to scoring.
    """
    running = recommend.model_makes(cleaning.clean_listings(advert_stream(spark, data_dir, max_files_per_trigger)))
    root = table_path(spark, data_dir, "stream_model_fit")

    def publish_fit(batch: DataFrame, batch_id: int) -> None:
        folder = versions.write_version({"fit": recommend.finish_fit(recommend.merged_models(batch))}, root)
        versions.publish(batch.sparkSession, folder)

    _run(_start(running, checkpoint_path(spark, data_dir, "stream_model_fit"), publish_fit, mode="complete"))
    return streamed_fit(spark, data_dir).select(*recommend.FIT_COLUMNS)


def streamed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit that the stream published last, with all columns that scoring needs."""
    folder = versions.latest(spark, table_path(spark, data_dir, "stream_model_fit"))
    if folder is None:
        empty = cleaning.clean_listings(apply_missing_rules(spark.createDataFrame([], RAW_LISTING_SCHEMA)))
        return recommend.model_fit(empty)
    return spark.read.parquet(f"{folder}/fit")


def is_late(scraped_at: F.Column, posted_at: F.Column, days: int = LATE_AFTER_DAYS) -> F.Column:
    """True when the advert was scraped more than ``days`` x 24 hours after posting."""
    return (F.unix_micros(scraped_at) - F.unix_micros(posted_at)) > F.lit(days * 86_400_000_000)


def stream_monthly_volume(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """On-time and late adverts per UTC posting month, from the stream.

    Lateness is a property of each row (its two times), so late rows are
    counted apart rather than dropped by a watermark, and the result does not
    depend on arrival order.
    """
    cleaned = cleaning.clean_listings(advert_stream(spark, data_dir, max_files_per_trigger))
    late = is_late(F.col("scraped_at"), F.col("posting_date"))
    running = (
        cleaned.where(F.col("posting_date").isNotNull())
        .groupBy("posting_year", "posting_month")
        .agg(
            F.count(F.when(~late, F.lit(1))).alias(COUNT),
            F.count(F.when(late, F.lit(1))).alias("late_count"),
        )
    )
    path = table_path(spark, data_dir, "stream_monthly_volume")
    sink = _publish_each_batch(path)
    _run(_start(running, checkpoint_path(spark, data_dir, "stream_monthly_volume"), sink, mode="complete"))
    return versions.current_table(spark, path, T.StructType.fromDDL("posting_year int, posting_month int, listing_count bigint, late_count bigint"))


STREAM_MONTHLY_VOLUME_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT posting_year, posting_month,
       count(*) FILTER (WHERE epoch_us(scraped_at) - epoch_us(posting_date) <= 2592000000000) AS listing_count,
       count(*) FILTER (WHERE epoch_us(scraped_at) - epoch_us(posting_date) > 2592000000000) AS late_count
FROM cleaned WHERE posting_date IS NOT NULL GROUP BY posting_year, posting_month"""
)
