"""Streaming merge of the advert change feed into the cleaned snapshot.

Each micro-batch of revisions is reduced to per-advert state and merged into
the bucketed snapshot table in place.  The merge keeps the latest revision by
``(revised_at, revision_id)``, so late, repeated or replayed changes cannot
undo newer ones, and a restart that replays a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import revisions
from lotwise.plans.revision_jobs import add_adverts, merge_changes
from lotwise.session import checkpoint_path, table_path
from lotwise.sources.tables import REVISION_SCHEMA, stream_table


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply the change feed to the snapshot as changes arrive; return the visible adverts.

    Adverts that are new since the last run are added first; a change that comes
    before its advert waits for it.
    """
    path = table_path(spark, data_dir, "stream_listing_snapshot")
    add_adverts(spark, data_dir, path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch.sparkSession, path, revisions.revision_state(batch))

    feed = stream_table(spark, data_dir, "listing_revisions", REVISION_SCHEMA, max_files_per_trigger)
    query = (
        feed.writeStream.option("checkpointLocation", checkpoint_path(spark, data_dir, "stream_revision_upsert"))
        .trigger(availableNow=True)
        .foreachBatch(merge_batch)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    return revisions.snapshot_view(spark.read.parquet(path))
