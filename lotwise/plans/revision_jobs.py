"""Jobs over the change feed and the market regions.

The advert snapshot that the change feed is merged into is a Parquet table
partitioned by a hash bucket of the advert id.  The number of buckets is
chosen from the size of the adverts when the snapshot is created, so a bucket
stays a few million rows however large the table grows, and it is stored
with the table (in its ``_layout`` folder, which Parquet readers skip).  A
merge rewrites only the buckets its changes touch (dynamic partition
overwrite); removed adverts stay as tombstones (their latest status says so), and
changes of adverts not seen yet wait for them, which keeps the merge idempotent and
order-independent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.missing import apply_missing_rules
from lotwise.operators import history
from lotwise.operators import regions as region_ops
from lotwise.operators import revisions
from lotwise.operators.cleaning import dedupe_listings, price_rule
from lotwise.plans.inputs import CLEANED_LISTINGS_WITH_SQL, cleaned_adverts
from lotwise.session import output_root, path_exists, table_path
from lotwise.sources import versions
from lotwise.sources.tables import read_listings, read_raw_listings, read_regions, read_revisions

# Fewest buckets of a snapshot, and the rows one bucket holds before another
# is added (about 4 million short rows make Parquet files of a few hundred MB).
MIN_SNAPSHOT_BUCKETS = 16
ROWS_PER_SNAPSHOT_BUCKET = 4_000_000


def listing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status and price of every advert in the change feed."""
    return revisions.current_listing_state(read_revisions(spark, data_dir))


CURRENT_LISTING_STATE_SQL = """WITH r AS (SELECT DISTINCT * FROM listing_revisions),
latest AS (SELECT listing_id, revision_id, CAST(revised_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS revised_at, status,
  row_number() OVER (PARTITION BY listing_id ORDER BY revised_at DESC, revision_id DESC) AS rn FROM r),
priced AS (SELECT listing_id, price AS last_price,
  row_number() OVER (PARTITION BY listing_id ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM r WHERE price IS NOT NULL),
counts AS (SELECT listing_id, count(DISTINCT revision_id) AS revision_count FROM r GROUP BY listing_id)
SELECT l.listing_id, l.revision_id, l.revised_at, l.status, p.last_price, c.revision_count
FROM latest l JOIN counts c USING (listing_id)
LEFT JOIN (SELECT * FROM priced WHERE rn = 1) p USING (listing_id)
WHERE l.rn = 1"""


def model_time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: how many adverts sold and how many minutes after posting they did."""
    unique = dedupe_listings(cleaned_adverts(spark, data_dir))
    return revisions.time_to_sale(unique, read_revisions(spark, data_dir))


TIME_TO_SALE_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, adverts AS (SELECT DISTINCT ON (listing_id) listing_id, model, posting_date
                FROM cleaned WHERE model IS NOT NULL),
sold AS (SELECT listing_id, min(CAST(revised_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS sold_at
         FROM listing_revisions WHERE status = 'sold' GROUP BY listing_id),
joined AS (SELECT a.model, s.sold_at,
                  CAST(floor(epoch_us(s.sold_at - a.posting_date) / 60000000) AS BIGINT) AS minutes
           FROM adverts a LEFT JOIN sold s USING (listing_id))
SELECT model, count(*) AS listing_count, count(sold_at) AS sold_count,
       count(sold_at) / count(*) AS sold_share,
       avg(minutes) AS mean_minutes_to_sale, min(minutes) AS min_minutes_to_sale,
       max(minutes) AS max_minutes_to_sale
FROM joined GROUP BY model"""
)


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and status history of every advert, written as a table that a rerun replaces."""
    spans = history.listing_history(read_listings(spark, data_dir), read_revisions(spark, data_dir))
    return versions.replace_table(spans, table_path(spark, data_dir, "listing_history"))


LISTING_HISTORY_WITH_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, versions AS (
  SELECT DISTINCT ON (listing_id) listing_id, NULL::BIGINT AS revision_id, 'active' AS status, price,
         scraped_at AS valid_from FROM ingested
  UNION ALL
  SELECT DISTINCT ON (revision_id) listing_id, revision_id, status, CASE WHEN isnan(price) THEN NULL ELSE price END,
         CAST(revised_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' FROM listing_revisions),
history AS (
  SELECT listing_id, CAST(row_number() OVER w AS INTEGER) AS version, revision_id, status,
         last_value(price IGNORE NULLS) OVER (PARTITION BY listing_id ORDER BY valid_from, revision_id NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
         valid_from, lead(valid_from) OVER w AS valid_to
  FROM versions WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from, revision_id NULLS FIRST)) """
)
LISTING_HISTORY_SQL = LISTING_HISTORY_WITH_SQL + "SELECT * FROM history"


def state_prices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts on the market and their mean price, for every day and state."""
    return history.daily_state_prices(listing_versions(spark, data_dir), read_listings(spark, data_dir))


DAILY_STATE_PRICES_SQL = (
    LISTING_HISTORY_WITH_SQL
    + """, days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(valid_from)), date_trunc('day', max(valid_from)),
                INTERVAL 1 DAY)) AS DATE) AS day FROM history),
states AS (SELECT DISTINCT listing_id, upper(state) AS state FROM ingested WHERE state IS NOT NULL)
SELECT day, state, count(*) AS listing_count, avg(price) AS price
FROM days JOIN history ON valid_from < day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
JOIN states USING (listing_id)
WHERE status = 'active' AND price IS NOT NULL AND price <> 0 AND price < 300000
GROUP BY day, state"""
)


def bucket_of(listing_id: F.Column, buckets: int) -> F.Column:
    """The snapshot bucket of an advert id."""
    return F.pmod(F.xxhash64(listing_id), F.lit(buckets)).cast("int")


def snapshot_bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_SNAPSHOT_BUCKET) -> int:
    """Buckets for a snapshot of ``rows`` adverts: at least the minimum, else one per ``rows_per_bucket``."""
    return max(MIN_SNAPSHOT_BUCKETS, math.ceil(rows / rows_per_bucket))


def _layout_path(path: str) -> str:
    return path.rstrip("/") + "/_layout"


def snapshot_buckets(spark: SparkSession, path: str) -> int:
    """The bucket count the snapshot at ``path`` was written with (one row is read)."""
    return int(spark.read.schema("buckets INT").json(_layout_path(path)).first()["buckets"])


def _write_buckets(rows: DataFrame, path: str, replaced: str) -> None:
    """Write snapshot rows, one file a bucket, over the whole table (``static``) or their buckets (``dynamic``)."""
    writer = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", replaced)
    writer.partitionBy("bucket").parquet(path)


def create_snapshot(spark: SparkSession, cleaned: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the base snapshot: one row per cleaned advert, no changes applied.

    Without ``buckets`` the count follows from the number of cleaned adverts,
    an upper bound of the unique ones; counting reads only the columns the
    cleaning rules test.  The layout is written after the rows, so a snapshot
    whose write was cut short has no layout and is created again.
    """
    if buckets is None:
        buckets = snapshot_bucket_count(cleaned.count())
    base = revisions.snapshot_base(dedupe_listings(cleaned)).withColumn(
        "bucket", bucket_of(F.col("listing_id"), buckets)
    )
    _write_buckets(base, path, "static")
    spark.createDataFrame([(buckets,)], "buckets INT").coalesce(1).write.mode("overwrite").json(_layout_path(path))


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete snapshot table, layout included, is stored at ``path``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS") and path_exists(
        spark, _layout_path(path) + "/_SUCCESS"
    )


def touched_buckets(spark: SparkSession, path: str, keyed_changes: DataFrame) -> DataFrame | None:
    """Snapshot rows of the buckets that ``keyed_changes`` (with a ``bucket`` column) touch.

    The bucket numbers become a partition filter, so the scan lists and reads
    only those folders.  ``None`` when there are no changes.
    """
    # At most one small integer per bucket reaches the driver.
    touched = [r[0] for r in keyed_changes.select("bucket").distinct().collect()]
    if not touched:
        return None
    return spark.read.parquet(path).where(F.col("bucket").isin(touched))


def merge_changes(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Merge revision state, adverts or both into the snapshot at ``path``, in place.

    Only the buckets that ``incoming`` touches are read, and only those it changes
    are rewritten, bucketed with the count stored in the snapshot's layout.  The
    merged rows are checkpointed before the overwrite, so the write never reads
    from the files it replaces.
    """
    output_root(spark)  # makes sure a checkpoint folder is configured
    if "base_price" not in incoming.columns:
        incoming = incoming.withColumn("base_price", F.lit(None).cast("double"))
    keyed = incoming.withColumn("bucket", bucket_of(F.col("listing_id"), snapshot_buckets(spark, path)))
    stored = touched_buckets(spark, path, keyed)
    if stored is None:
        return
    news = revisions.news_for(stored, keyed).checkpoint(eager=True)
    stored = touched_buckets(spark, path, news)
    if stored is not None:
        _write_buckets(revisions.folded(stored, news).checkpoint(eager=True), path, "dynamic")


def add_adverts(spark: SparkSession, data_dir: str, path: str) -> None:
    """Bring the snapshot at ``path`` up to the cleaned adverts of ``data_dir``; it is created if missing."""
    cleaned = cleaned_adverts(spark, data_dir)
    if snapshot_exists(spark, path):
        merge_changes(spark, path, revisions.snapshot_base(dedupe_listings(cleaned)))
    else:
        create_snapshot(spark, cleaned, path)


def upserted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts after merging the whole change feed, in place.

    Each run adds the adverts that are new.  Changes may come before their advert;
    they take effect once it arrives.  Rerunning with the same tables writes nothing.
    """
    path = table_path(spark, data_dir, "listing_snapshot")
    add_adverts(spark, data_dir, path)
    merge_changes(spark, path, revisions.revision_state(read_revisions(spark, data_dir)))
    return revisions.snapshot_view(spark.read.parquet(path))


LISTING_REVISION_UPSERT_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, snap AS (SELECT DISTINCT ON (listing_id) listing_id, price FROM cleaned),
r AS (SELECT DISTINCT * FROM listing_revisions),
latest AS (SELECT listing_id, CAST(revised_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS revised_at, status,
  row_number() OVER (PARTITION BY listing_id ORDER BY revised_at DESC, revision_id DESC) AS rn FROM r),
priced AS (SELECT listing_id, price AS last_price,
  row_number() OVER (PARTITION BY listing_id ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM r WHERE price IS NOT NULL),
merged AS (
  SELECT s.listing_id, coalesce(p.last_price, s.price) AS price,
         coalesce(l.status, 'active') AS status, l.revised_at
  FROM snap s
  LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l USING (listing_id)
  LEFT JOIN (SELECT * FROM priced WHERE rn = 1) p USING (listing_id))
SELECT listing_id, price,
  CASE WHEN price <= 5000 THEN '<$5000' WHEN price <= 15000 THEN '$5000-15000'
       WHEN price <= 25000 THEN '$15000-25000' WHEN price > 25000 THEN '>$25000' END AS price_range,
  status, revised_at
FROM merged
WHERE status NOT IN ('sold', 'expired', 'deleted') AND price IS NOT NULL AND price <> 0 AND price < 300000"""
)


def region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts and mean price per known market region."""
    # The price rule goes first, so that Parquet can skip data by it.
    usable = apply_missing_rules(read_raw_listings(spark, data_dir).where(price_rule(F.col("price"))))
    return region_ops.region_price_summary(usable, read_regions(spark, data_dir))


REGION_PRICE_SUMMARY_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT i.region_url, m.region, upper(m.state) AS state, count(*) AS listing_count,
       avg(i.price) AS price
FROM ingested i JOIN market_regions m ON i.region_url = m.region_url
WHERE i.price IS NOT NULL AND i.price <> 0 AND i.price < 300000
GROUP BY i.region_url, m.region, m.state"""
)


def region_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts with an unknown region, no state, or a state unlike their region's.

    Written as a report table and returned as stored.
    """
    report = region_ops.listing_region_validation(
        read_listings(spark, data_dir), read_regions(spark, data_dir)
    )
    return versions.replace_table(report, table_path(spark, data_dir, "region_validation"))


LISTING_REGION_VALIDATION_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, j AS (SELECT i.listing_id, i.state, m.state AS region_state, m.region_url IS NOT NULL AS known
           FROM ingested i LEFT JOIN market_regions m ON i.region_url = m.region_url)
SELECT listing_id, 'unknown_region' AS check_name, state AS listing_state, region_state FROM j WHERE NOT known
UNION ALL
SELECT listing_id, 'missing_state', state, region_state FROM j WHERE state IS NULL
UNION ALL
SELECT listing_id, 'state_mismatch', state, region_state FROM j
WHERE known AND state IS NOT NULL AND upper(state) <> upper(region_state)"""
)
