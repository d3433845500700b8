"""The advert change feed: latest state per advert and merging it into a snapshot.

A listing's revision state is two "latest" values: the latest revision
overall (by ``revised_at``, then ``revision_id``) and the latest revision that
carries a price.  Both are maxima of structs, so combining states is a
``greatest`` of structs: associative, commutative and idempotent.  That makes
the merge safe for changes arriving out of order, arriving twice, or being
replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.buckets import PRICE_BUCKETS, bucket_label
from lotwise.functions.timeparse import whole_minutes_between
from lotwise.operators.cleaning import PRICE_CAP, price_rule

# Statuses that take an advert off the market.
REMOVED_STATUSES = ("sold", "expired", "deleted")
ACTIVE = "active"
SOLD = "sold"

STATE_COLUMNS = ("listing_id", "latest", "priced")


def _latest(df: DataFrame) -> Column:
    return F.struct(
        F.col("revised_at").alias("revised_at"),
        F.col("revision_id").alias("revision_id"),
        F.col("status").alias("status"),
    )


def _priced(df: DataFrame) -> Column:
    return F.when(
        F.col("price").isNotNull(),
        F.struct(
            F.col("revised_at").alias("revised_at"),
            F.col("revision_id").alias("revision_id"),
            F.col("price").alias("price"),
        ),
    )


def revision_state(revisions: DataFrame) -> DataFrame:
    """Per listing: ``latest`` (revised_at, revision_id, status) and ``priced``.

    ``priced`` is (revised_at, revision_id, price) of the latest revision
    whose price is not null (0 is a price).  Repeated revisions are identical,
    so they do not change either maximum.
    """
    return revisions.groupBy("listing_id").agg(
        F.max(_latest(revisions)).alias("latest"),
        F.max(_priced(revisions)).alias("priced"),
    )


def current_listing_state(revisions: DataFrame) -> DataFrame:
    """Latest status and price of every advert in the feed, orphans included."""
    state = revisions.groupBy("listing_id").agg(
        F.max(_latest(revisions)).alias("latest"),
        F.max(_priced(revisions)).alias("priced"),
        F.count_distinct("revision_id").alias("revision_count"),
    )
    return state.select(
        "listing_id",
        F.col("latest.revision_id").alias("revision_id"),
        F.col("latest.revised_at").alias("revised_at"),
        F.col("latest.status").alias("status"),
        F.col("priced.price").alias("last_price"),
        "revision_count",
    )


def snapshot_base(cleaned_unique: DataFrame) -> DataFrame:
    """Snapshot rows before any change: one per advert, no revision state yet."""
    latest_type = "struct<revised_at:timestamp,revision_id:bigint,status:string>"
    priced_type = "struct<revised_at:timestamp,revision_id:bigint,price:double>"
    return cleaned_unique.select(
        "listing_id",
        F.col("price").alias("base_price"),
        F.lit(None).cast(latest_type).alias("latest"),
        F.lit(None).cast(priced_type).alias("priced"),
    )


def merge_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold revision state into snapshot rows; changes of unknown adverts are ignored.

    The join is keyed on ``listing_id`` on both sides; when both are already
    partitioned by it (as after a dedupe and a grouped aggregate) Spark adds
    no shuffle.
    """
    s, c = snapshot.alias("s"), changes.alias("c")
    return s.join(c, F.col("s.listing_id") == F.col("c.listing_id"), "left").select(
        F.col("s.listing_id").alias("listing_id"),
        F.col("s.base_price").alias("base_price"),
        F.greatest(F.col("s.latest"), F.col("c.latest")).alias("latest"),
        F.greatest(F.col("s.priced"), F.col("c.priced")).alias("priced"),
        *[F.col(f"s.{x}") for x in snapshot.columns if x not in ("listing_id", "base_price", "latest", "priced")],
    )


def news_for(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows of ``incoming`` that tell a stored ``snapshot`` something new.

    ``incoming`` has snapshot rows: adverts, changes, or both.  A row is news if its
    id is not stored yet, or its advert or a later change is missing there.
    """
    stored = snapshot.select("listing_id", *[F.col(c).alias(f"_{c}") for c in ("base_price", "latest", "priced")])
    later = lambda c: F.col(c).isNotNull() & (F.col(f"_{c}").isNull() | (F.col(c) > F.col(f"_{c}")))
    arrived = F.col("base_price").isNotNull() & F.col("_base_price").isNull()
    return incoming.join(stored, "listing_id", "left").where(arrived | later("latest") | later("priced")).select(*incoming.columns)


def folded(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Snapshot rows and ``incoming`` ones as one row per advert.

    Changes of an advert that has not arrived yet wait in a row without a base
    price.  Every part is a maximum, so order and repeats do not matter.
    """
    rows = snapshot.unionByName(incoming)
    keys = [c for c in snapshot.columns if c not in ("base_price", "latest", "priced")]
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("base_price", "latest", "priced")])


def snapshot_view(snapshot: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """The visible adverts of a merged snapshot.

    An advert whose latest status is sold, expired or deleted is gone; the
    price becomes the latest revised price, its bucket is derived again, and
    the cleaning price rule applies again.  Adverts never revised are
    ``active`` with a null ``revised_at``.  Changes that wait for their advert
    (no base price) show nothing.
    """
    snapshot = snapshot.where(F.col("base_price").isNotNull())
    price = F.coalesce(F.col("priced.price"), F.col("base_price"))
    status = F.coalesce(F.col("latest.status"), F.lit(ACTIVE))
    visible = snapshot.where(~status.isin(*REMOVED_STATUSES) & price_rule(price, cap))
    return visible.select(
        "listing_id",
        price.alias("price"),
        bucket_label(price, PRICE_BUCKETS).alias("price_range"),
        status.alias("status"),
        F.col("latest.revised_at").alias("revised_at"),
    )


def apply_revisions(cleaned_unique: DataFrame, revisions: DataFrame) -> DataFrame:
    """Batch form of the merge: snapshot of unique cleaned adverts plus the whole feed."""
    return snapshot_view(merge_state(snapshot_base(cleaned_unique), revision_state(revisions)))


def first_sale(revisions: DataFrame) -> DataFrame:
    """Per advert with a ``sold`` change: the time of its earliest one.

    A grouped minimum with a map-side partial step, so an advert with many
    (or repeated) changes sends one row per task to the shuffle.
    """
    return (
        revisions.where(F.col("status") == F.lit(SOLD))
        .groupBy("listing_id")
        .agg(F.min("revised_at").alias("sold_at"))
    )


def time_to_sale(cleaned_unique: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per model: adverts, adverts sold, and how long the sold ones were listed.

    ``cleaned_unique`` holds one row per advert.  An advert is sold when its
    change feed has a ``sold`` change; its time to sale is the whole minutes
    (rounded down) from its posting to the earliest such change, null when the
    posting time is unknown.  ``sold_share`` is sold adverts over adverts of
    the model.  Both inputs are keyed by ``listing_id`` after their own
    aggregates, so the join adds no shuffle of its own; the per-model
    aggregate is partial before its shuffle, so a model holding a large share
    of the adverts is no hot spot.
    """
    adverts = cleaned_unique.where(F.col("model").isNotNull()).select("listing_id", "model", "posting_date")
    sold = first_sale(revisions)
    joined = adverts.join(sold, "listing_id", "left")
    minutes = whole_minutes_between(F.col("posting_date"), F.col("sold_at"))
    return (
        joined.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.count("sold_at").alias("sold_count"),
            F.avg(minutes).alias("mean_minutes_to_sale"),
            F.min(minutes).alias("min_minutes_to_sale"),
            F.max(minutes).alias("max_minutes_to_sale"),
        )
        .withColumn("sold_share", F.col("sold_count") / F.col("listing_count"))
        .select(
            "model",
            "listing_count",
            "sold_count",
            "sold_share",
            "mean_minutes_to_sale",
            "min_minutes_to_sale",
            "max_minutes_to_sale",
        )
    )
