"""Jobs that compare vehicles across adverts, and the refresh of the dashboard's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.buckets import PRICE_BUCKETS, YEAR_BUCKETS
from lotwise.operators import history, imputation, prices, summaries, trends
from lotwise.operators.cleaning import UNUSED_COLUMNS, clean_listings, dedupe_listings, dimension_measure_view
from lotwise.plans.inputs import CLEANED_LISTINGS_WITH_SQL, cleaned_adverts
from lotwise.plans.revision_jobs import LISTING_HISTORY_WITH_SQL
from lotwise.session import table_path
from lotwise.sources import versions
from lotwise.sources.tables import read_listings, read_revisions


def imputed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All adverts with missing attributes filled from adverts of the same model, written as a table.

    The usual values are written first, so Spark knows their size when it joins them.
    """
    listings, root = read_listings(spark, data_dir), table_path(spark, data_dir, "imputed_listings")
    usual = versions.write_version({"usual_values": imputation.usual_values(listings)}, f"{root}/models")
    filled = imputation.impute_listings(listings, spark.read.parquet(f"{usual}/usual_values"))
    folder = versions.write_version({"listings": filled}, root)
    versions.publish(spark, folder)
    return spark.read.schema(filled.schema).parquet(f"{folder}/listings")


_USUAL_SQL = ", ".join(
    f"(SELECT {c} FROM ingested o WHERE o.model = i.model AND o.{c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS usual_{c}"
    for c in imputation.IMPUTED_COLUMNS
)
IMPUTED_LISTINGS_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + f", usual AS (SELECT i.model, {_USUAL_SQL} FROM (SELECT DISTINCT model FROM ingested WHERE model IS NOT NULL) i) "
    + "SELECT i.* REPLACE ("
    + ", ".join(f"coalesce(i.{c}, u.usual_{c}) AS {c}" for c in imputation.IMPUTED_COLUMNS)
    + "), CAST("
    + " + ".join(f"CAST(i.{c} IS NULL AND u.usual_{c} IS NOT NULL AS INTEGER)" for c in imputation.IMPUTED_COLUMNS)
    + " AS INTEGER) AS filled_count FROM ingested i LEFT JOIN usual u ON i.model = u.model"
)


def refreshed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every advert table of the dashboard from the raw export; returns control totals.

    The tables are made from the imputed adverts, written side by side and published
    together, so readers see all old or all new ones and a failed run leaves the old.
    """
    listings = imputed_listings(spark, data_dir).drop("filled_count")
    cleaned = clean_listings(listings)
    view = dimension_measure_view(clean_listings(listings, drops=tuple(c for c in UNUSED_COLUMNS if c != "condition")))
    tables = {
        "processed_snapshot": cleaned.hint("rebalance", F.col("posting_year")),
        "overview_pies": summaries.bucket_shares(cleaned, (PRICE_BUCKETS, YEAR_BUCKETS)),
        "state_average_price": summaries.state_average_price(cleaned),
        "trend_all_dimensions": trends.trend_all_dimensions(view),
        "count_bars_all_dimensions": trends.count_bars_all_dimensions(view),
    }
    folder = versions.write_version(tables, table_path(spark, data_dir, "dashboard"), {"processed_snapshot": ["posting_year"]})
    totals = None
    for name, table in tables.items():
        written = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        adverts = F.col(summaries.COUNT) if summaries.COUNT in table.columns else F.lit(1)
        worth = F.sum(F.col("price") * adverts) if "price" in table.columns else F.lit(None).cast("double")
        row = written.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(adverts), F.lit(0)).cast("long").alias("listing_total"), worth.alias("price_total"))
        row = row.select(F.lit(name).alias("table_name"), "*")
        totals = row if totals is None else totals.union(row)
    versions.publish(spark, folder)
    return totals


def dashboard_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the last complete dashboard refresh."""
    folder = versions.latest(spark, table_path(spark, data_dir, "dashboard"))
    if folder is None:
        raise FileNotFoundError("the dashboard was never refreshed for this folder")
    return spark.read.parquet(f"{folder}/{name}")


def like_for_like_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of each state for the same models and years."""
    return prices.like_for_like_state_prices(cleaned_adverts(spark, data_dir))


LIKE_FOR_LIKE_STATE_PRICES_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, expected AS (
  SELECT model, year, avg(price) AS expected FROM cleaned WHERE state IS NOT NULL
  GROUP BY model, year HAVING count(DISTINCT state) > 1)
SELECT state, count(*) AS listing_count, avg(price) AS price, avg(expected) AS expected_price,
       avg(price) / nullif(avg(expected), 0) AS price_level
FROM cleaned JOIN expected USING (model, year) WHERE state IS NOT NULL GROUP BY state"""
)


def estimated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each advertised vehicle should cost, and how far its asking price is from that."""
    unique = dedupe_listings(cleaned_adverts(spark, data_dir).select("listing_id", "price", "model", "year"))
    return prices.price_estimates(unique)


def reposted_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts of vehicles that were advertised again, with the change of price."""
    return history.reposted_vehicles(read_listings(spark, data_dir))


REPOSTED_VEHICLES_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """, adverts AS (
  SELECT DISTINCT ON (listing_id) listing_id, upper(trim("VIN")) AS vin, scraped_at,
         CASE WHEN price <> 0 AND price < 300000 THEN price END AS price
  FROM ingested WHERE trim("VIN") <> ''),
numbered AS (
  SELECT listing_id, vin, CAST(row_number() OVER w AS INTEGER) AS advert_number, scraped_at, price,
         lag(listing_id) OVER w AS previous_listing_id, price - lag(price) OVER w AS price_change, count(*) OVER (PARTITION BY vin) AS adverts
  FROM adverts WINDOW w AS (PARTITION BY vin ORDER BY scraped_at, listing_id))
SELECT * EXCLUDE (adverts) FROM numbered WHERE adverts > 1"""
)


def model_sale_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far sellers of each vehicle model come down before the sale."""
    listings = read_listings(spark, data_dir)
    return history.sale_discounts(history.listing_history(listings, read_revisions(spark, data_dir)), listings)


SALE_DISCOUNTS_SQL = (
    LISTING_HISTORY_WITH_SQL
    + """, sales AS (SELECT listing_id, min(version) AS sale FROM history WHERE status = 'sold' GROUP BY listing_id),
priced AS (
  SELECT listing_id, arg_min(price, version) AS first_price, arg_max(price, version) AS last_price
  FROM history JOIN sales USING (listing_id) WHERE version <= sale AND price > 0 AND price < 300000 GROUP BY listing_id),
models AS (SELECT DISTINCT ON (listing_id) listing_id, model FROM ingested WHERE model IS NOT NULL)
SELECT model, count(*) AS sold_count, count(*) FILTER (WHERE last_price < first_price) AS reduced_count,
       median(1 - last_price / first_price) AS median_discount
FROM priced JOIN models USING (listing_id) GROUP BY model"""
)
