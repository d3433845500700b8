"""Jobs behind the dashboard's charts: pies, bars, grouped summaries and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.buckets import PRICE_BUCKETS, YEAR_BUCKETS
from lotwise.operators import summaries, trends
from lotwise.operators.summaries import COUNT
from lotwise.plans.inputs import CLEANED_LISTINGS_WITH_SQL, cleaned_adverts, model_years, trend_view

_W = CLEANED_LISTINGS_WITH_SQL


def manufacturer_pie(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Share of cleaned adverts per manufacturer: top ``k`` plus an ``other`` slice."""
    return summaries.pie_slices(cleaned_adverts(spark, data_dir), "manufacturer", k)


MANUFACTURER_PIE_SQL = (
    _W
    + """, counts AS (SELECT manufacturer, count(*) AS listing_count FROM cleaned
                WHERE manufacturer IS NOT NULL GROUP BY manufacturer),
ranked AS (SELECT *, row_number() OVER (ORDER BY listing_count DESC, manufacturer) AS rn FROM counts),
slices AS (
  SELECT manufacturer, false AS is_other, listing_count FROM ranked WHERE rn <= 15
  UNION ALL
  SELECT 'other', true, sum(listing_count) FROM ranked WHERE rn > 15 HAVING count(*) > 0)
SELECT manufacturer, is_other, CAST(listing_count AS BIGINT) AS listing_count,
       listing_count / sum(listing_count) OVER () AS share FROM slices"""
)


def market_overview_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview tab's four panels in one table, from one scan."""
    return summaries.market_overview(cleaned_adverts(spark, data_dir))


MARKET_OVERVIEW_SQL = (
    _W
    + """, panels AS (
  SELECT 'price_range' AS panel, price_range AS key, price FROM cleaned
  UNION ALL SELECT 'year_range', year_range, price FROM cleaned
  UNION ALL SELECT 'state', state, price FROM cleaned
  UNION ALL SELECT 'year', CAST(year AS VARCHAR), price FROM cleaned WHERE year BETWEEN 2000 AND 2021),
agg AS (SELECT panel, key, count(*) AS listing_count, avg(price) AS price, stddev_pop(price) AS price_std
        FROM panels WHERE key IS NOT NULL GROUP BY panel, key),
labels AS (SELECT * FROM (VALUES ('price_range', '<$5000'), ('price_range', '$5000-15000'),
   ('price_range', '$15000-25000'), ('price_range', '>$25000'), ('year_range', '<2005'),
   ('year_range', '2005-2010'), ('year_range', '2010-2015'), ('year_range', '>2015')) t(panel, key))
SELECT panel, key, CAST(listing_count AS BIGINT) AS listing_count, price, price_std FROM agg
UNION ALL
SELECT l.panel, l.key, 0, NULL, NULL FROM labels l
WHERE NOT EXISTS (SELECT 1 FROM agg a WHERE a.panel = l.panel AND a.key = l.key)"""
)


def state_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and advert count per state: the data of the dashboard's map."""
    return summaries.state_average_price(cleaned_adverts(spark, data_dir))


STATE_AVERAGE_PRICE_SQL = (
    _W
    + """SELECT state, avg(price) AS price, count(*) AS listing_count
FROM cleaned WHERE state IS NOT NULL GROUP BY state"""
)


def yearly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of price per model year, 2000 to 2021."""
    return trends.price_trend(cleaned_adverts(spark, data_dir, filters=model_years()), "year")


PRICE_TREND_SQL = (
    _W
    + """SELECT year, avg(price) AS price, stddev_pop(price) AS price_std, count(*) AS listing_count
FROM cleaned WHERE year BETWEEN 2000 AND 2021 GROUP BY year"""
)


def manufacturer_count_bars(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Bars of adverts per manufacturer in display order, ``other`` first."""
    return summaries.count_bars(cleaned_adverts(spark, data_dir), "manufacturer", k)


COUNT_BARS_SQL = (
    _W
    + """, counts AS (SELECT manufacturer, count(*) AS listing_count FROM cleaned
                WHERE manufacturer IS NOT NULL GROUP BY manufacturer),
ranked AS (SELECT *, row_number() OVER (ORDER BY listing_count DESC, manufacturer) AS rn FROM counts),
bars AS (
  SELECT manufacturer, false AS is_other, listing_count, rn FROM ranked WHERE rn <= 15
  UNION ALL
  SELECT NULL, true, sum(listing_count), NULL FROM ranked WHERE rn > 15 HAVING count(*) > 0)
SELECT CAST(row_number() OVER (ORDER BY is_other DESC, rn DESC) AS INTEGER) AS position,
       CASE WHEN is_other THEN 'other' ELSE manufacturer END AS manufacturer, is_other,
       CAST(listing_count AS BIGINT) AS listing_count FROM bars"""
)


def paint_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts per paint colour, most frequent first."""
    counts = summaries.value_counts(cleaned_adverts(spark, data_dir), "paint_color")
    return counts.orderBy(F.desc(COUNT), F.asc("paint_color"))


VALUE_COUNTS_SQL = (
    _W
    + """SELECT paint_color, count(*) AS listing_count FROM cleaned
WHERE paint_color IS NOT NULL GROUP BY paint_color"""
)


def odometer_count_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null odometer readings per manufacturer."""
    return summaries.grouped_summary(cleaned_adverts(spark, data_dir), "manufacturer", "odometer", "count")


GROUP_COUNT_SQL = (
    _W
    + """SELECT manufacturer, count(odometer) AS odometer FROM cleaned
WHERE manufacturer IS NOT NULL AND odometer IS NOT NULL GROUP BY manufacturer"""
)


def mean_odometer_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean odometer reading per state."""
    return summaries.grouped_summary(cleaned_adverts(spark, data_dir), "state", "odometer", "mean")


GROUP_MEAN_SQL = (
    _W
    + """SELECT state, avg(odometer) AS odometer FROM cleaned
WHERE state IS NOT NULL AND odometer IS NOT NULL GROUP BY state"""
)


def price_sum_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total asking price per vehicle type."""
    return summaries.grouped_summary(cleaned_adverts(spark, data_dir), "type", "price", "sum")


GROUP_SUM_SQL = (
    _W
    + """SELECT type, sum(price) AS price FROM cleaned
WHERE type IS NOT NULL AND price IS NOT NULL GROUP BY type"""
)


def top_manufacturers_by_mean_price(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` manufacturers of highest mean price, ranked."""
    return summaries.grouped_summary(
        cleaned_adverts(spark, data_dir), "manufacturer", "price", "mean", num_vals=n
    )


GROUP_TOP_N_SQL = (
    _W
    + """SELECT CAST(row_number() OVER (ORDER BY price DESC, manufacturer) AS INTEGER) AS rank,
       manufacturer, price
FROM (SELECT manufacturer, avg(price) AS price FROM cleaned
      WHERE manufacturer IS NOT NULL GROUP BY manufacturer)
ORDER BY price DESC, manufacturer LIMIT 5"""
)


def price_bucket_summary(spark: SparkSession, data_dir: str, max_price: float = 15000.0) -> DataFrame:
    """Count, sum and mean per price bucket over adverts up to ``max_price``; empty buckets kept."""
    rows = cleaned_adverts(spark, data_dir, filters=[("price", "<=", max_price)])
    return summaries.bucket_summary(rows, PRICE_BUCKETS, "price").select(
        "position", "price_range", COUNT, "price_sum", "price_mean"
    )


BUCKET_SUMMARY_SQL = (
    _W
    + """, labels AS (SELECT * FROM (VALUES (1, '<$5000'), (2, '$5000-15000'), (3, '$15000-25000'),
                                 (4, '>$25000')) t(position, price_range)),
agg AS (SELECT price_range, count(*) AS n, sum(price) AS s, avg(price) AS m FROM cleaned
        WHERE price <= 15000 GROUP BY price_range)
SELECT CAST(l.position AS INTEGER) AS position, l.price_range,
       CAST(coalesce(a.n, 0) AS BIGINT) AS listing_count,
       coalesce(a.s, 0.0) AS price_sum, a.m AS price_mean
FROM labels l LEFT JOIN agg a ON a.price_range = l.price_range"""
)


def yearly_price_error_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price plus and minus one population deviation per model year."""
    return trends.price_error_band(trends.price_trend(cleaned_adverts(spark, data_dir, filters=model_years()), "year"))


PRICE_ERROR_BAND_SQL = (
    _W
    + """SELECT year, avg(price) AS price, avg(price) - stddev_pop(price) AS price_low,
       avg(price) + stddev_pop(price) AS price_high
FROM cleaned WHERE year BETWEEN 2000 AND 2021 GROUP BY year"""
)


def price_by_year_and_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per (model year, manufacturer), years 2000 to 2021."""
    return trends.price_trend_given(trend_view(spark, data_dir, model_years()), "manufacturer")


PRICE_TREND_GIVEN_SQL = (
    _W
    + """SELECT year, manufacturer, avg(price) AS price, count(*) AS listing_count FROM cleaned_c
WHERE year BETWEEN 2000 AND 2021 AND manufacturer IS NOT NULL GROUP BY year, manufacturer"""
)


def manufacturer_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year-ordered price curve per manufacturer."""
    given = trends.price_trend_given(trend_view(spark, data_dir, model_years()), "manufacturer")
    return trends.price_series(given, "manufacturer")


def price_series_by_every_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year-ordered price curve per value of every dimension but the model year."""
    return trends.price_series_all_dimensions(trend_view(spark, data_dir, model_years()))


def dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of each dashboard dimension."""
    return trends.group_cardinality(trend_view(spark, data_dir))


GROUP_CARDINALITY_SQL = (
    _W
    + """SELECT * FROM (VALUES
  ('year', (SELECT count(DISTINCT year) FROM cleaned_c)),
  ('state', (SELECT count(DISTINCT state) FROM cleaned_c)),
  ('manufacturer', (SELECT count(DISTINCT manufacturer) FROM cleaned_c)),
  ('model', (SELECT count(DISTINCT model) FROM cleaned_c)),
  ('condition', (SELECT count(DISTINCT condition) FROM cleaned_c)),
  ('odometer', (SELECT count(DISTINCT odometer) FROM cleaned_c)),
  ('fuel', (SELECT count(DISTINCT fuel) FROM cleaned_c)),
  ('size', (SELECT count(DISTINCT size) FROM cleaned_c)),
  ('type', (SELECT count(DISTINCT type) FROM cleaned_c)),
  ('cylinders', (SELECT count(DISTINCT cylinders) FROM cleaned_c)),
  ('drive', (SELECT count(DISTINCT drive) FROM cleaned_c)),
  ('transmission', (SELECT count(DISTINCT transmission) FROM cleaned_c)),
  ('paint_color', (SELECT count(DISTINCT paint_color) FROM cleaned_c)),
  ('price_range', (SELECT count(DISTINCT price_range) FROM cleaned_c)),
  ('year_range', (SELECT count(DISTINCT year_range) FROM cleaned_c)),
  ('odometer_range', (SELECT count(DISTINCT odometer_range) FROM cleaned_c))
) t(dimension, distinct_count)"""
)


def approx_dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per dashboard dimension."""
    return trends.approx_group_cardinality(trend_view(spark, data_dir))


def price_bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview's price pie: count and share per non-empty price bucket."""
    slices = summaries.top_k_values(cleaned_adverts(spark, data_dir), "price_range", 15)
    return summaries.with_share(slices).select("price_range", COUNT, "share")


CATEGORY_SHARE_SQL = (
    _W
    + """SELECT price_range, count(*) AS listing_count,
       count(*) / sum(count(*)) OVER () AS share
FROM cleaned WHERE price_range IS NOT NULL GROUP BY price_range"""
)


def year_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts per model-year bucket, positioned in bucket order."""
    counts = summaries.bucket_counts(cleaned_adverts(spark, data_dir), YEAR_BUCKETS)
    return summaries.sort_by_bucket(counts, YEAR_BUCKETS)


SORT_AGGREGATE_SQL = (
    _W
    + """SELECT CAST(CASE year_range WHEN '<2005' THEN 1 WHEN '2005-2010' THEN 2
                         WHEN '2010-2015' THEN 3 WHEN '>2015' THEN 4 END AS INTEGER) AS position,
       year_range, count(*) AS listing_count
FROM cleaned WHERE year_range IS NOT NULL GROUP BY year_range"""
)


def top_models(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most listed models, ranked, with no remainder slice."""
    return summaries.top_k_values(cleaned_adverts(spark, data_dir), "model", k).select(
        "rank", "model", COUNT
    )


TOP_K_VALUES_SQL = (
    _W
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, model) AS INTEGER) AS rank,
       model, count(*) AS listing_count
FROM cleaned WHERE model IS NOT NULL GROUP BY model
ORDER BY listing_count DESC, model LIMIT 15"""
)


def model_slices(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most listed models plus an ``other`` row summing every other model."""
    return summaries.top_k_with_other(cleaned_adverts(spark, data_dir), "model", k)


TOP_K_WITH_OTHER_SQL = (
    _W
    + """, counts AS (SELECT model, count(*) AS listing_count FROM cleaned
                WHERE model IS NOT NULL GROUP BY model),
ranked AS (SELECT *, row_number() OVER (ORDER BY listing_count DESC, model) AS rn FROM counts)
SELECT model, false AS is_other, CAST(listing_count AS BIGINT) AS listing_count,
       CAST(rn AS INTEGER) AS rank FROM ranked WHERE rn <= 15
UNION ALL
SELECT 'other', true, CAST(sum(listing_count) AS BIGINT), CAST(NULL AS INTEGER)
FROM ranked WHERE rn > 15 HAVING count(*) > 0"""
)


def trend_by_every_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation of price per value of all sixteen dimensions."""
    return trends.trend_all_dimensions(trend_view(spark, data_dir))


# The trend view in long form: one row per (dimension, value) cell of each advert.
_DIMENSION_CELLS_SQL = """cells AS (
  SELECT 'year' AS dimension, NULL::VARCHAR AS key_text, CAST(year AS DOUBLE) AS key_num, price FROM cleaned_c WHERE year IS NOT NULL AND year BETWEEN 2000 AND 2021
  UNION ALL SELECT 'state', state, NULL::DOUBLE, price FROM cleaned_c WHERE state IS NOT NULL
  UNION ALL SELECT 'manufacturer', manufacturer, NULL::DOUBLE, price FROM cleaned_c WHERE manufacturer IS NOT NULL
  UNION ALL SELECT 'model', model, NULL::DOUBLE, price FROM cleaned_c WHERE model IS NOT NULL
  UNION ALL SELECT 'condition', condition, NULL::DOUBLE, price FROM cleaned_c WHERE condition IS NOT NULL
  UNION ALL SELECT 'odometer' AS dimension, NULL::VARCHAR AS key_text, CAST(odometer AS DOUBLE) AS key_num, price FROM cleaned_c WHERE odometer IS NOT NULL
  UNION ALL SELECT 'fuel', fuel, NULL::DOUBLE, price FROM cleaned_c WHERE fuel IS NOT NULL
  UNION ALL SELECT 'size', size, NULL::DOUBLE, price FROM cleaned_c WHERE size IS NOT NULL
  UNION ALL SELECT 'type', type, NULL::DOUBLE, price FROM cleaned_c WHERE type IS NOT NULL
  UNION ALL SELECT 'cylinders', cylinders, NULL::DOUBLE, price FROM cleaned_c WHERE cylinders IS NOT NULL
  UNION ALL SELECT 'drive', drive, NULL::DOUBLE, price FROM cleaned_c WHERE drive IS NOT NULL
  UNION ALL SELECT 'transmission', transmission, NULL::DOUBLE, price FROM cleaned_c WHERE transmission IS NOT NULL
  UNION ALL SELECT 'paint_color', paint_color, NULL::DOUBLE, price FROM cleaned_c WHERE paint_color IS NOT NULL
  UNION ALL SELECT 'price_range', price_range, NULL::DOUBLE, price FROM cleaned_c WHERE price_range IS NOT NULL
  UNION ALL SELECT 'year_range', year_range, NULL::DOUBLE, price FROM cleaned_c WHERE year_range IS NOT NULL
  UNION ALL SELECT 'odometer_range', odometer_range, NULL::DOUBLE, price FROM cleaned_c WHERE odometer_range IS NOT NULL)"""

TREND_ALL_DIMENSIONS_SQL = (
    _W
    + ", "
    + _DIMENSION_CELLS_SQL
    + """
SELECT dimension, key_text, key_num, count(*) AS listing_count, avg(price) AS price,
       stddev_pop(price) AS price_std
FROM cells GROUP BY dimension, key_text, key_num"""
)


def count_bars_by_every_dimension(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Bar data (top ``k`` plus ``other``) for every dashboard dimension."""
    return trends.count_bars_all_dimensions(trend_view(spark, data_dir), k=k)


COUNT_BARS_ALL_DIMENSIONS_SQL = (
    _W
    + """, cells AS (
  SELECT 'year' AS dimension, NULL::VARCHAR AS key_text, CAST(year AS DOUBLE) AS key_num, price FROM cleaned_c WHERE year IS NOT NULL
  UNION ALL SELECT 'state', state, NULL::DOUBLE, price FROM cleaned_c WHERE state IS NOT NULL
  UNION ALL SELECT 'manufacturer', manufacturer, NULL::DOUBLE, price FROM cleaned_c WHERE manufacturer IS NOT NULL
  UNION ALL SELECT 'model', model, NULL::DOUBLE, price FROM cleaned_c WHERE model IS NOT NULL
  UNION ALL SELECT 'condition', condition, NULL::DOUBLE, price FROM cleaned_c WHERE condition IS NOT NULL
  UNION ALL SELECT 'odometer' AS dimension, NULL::VARCHAR AS key_text, CAST(odometer AS DOUBLE) AS key_num, price FROM cleaned_c WHERE odometer IS NOT NULL
  UNION ALL SELECT 'fuel', fuel, NULL::DOUBLE, price FROM cleaned_c WHERE fuel IS NOT NULL
  UNION ALL SELECT 'size', size, NULL::DOUBLE, price FROM cleaned_c WHERE size IS NOT NULL
  UNION ALL SELECT 'type', type, NULL::DOUBLE, price FROM cleaned_c WHERE type IS NOT NULL
  UNION ALL SELECT 'cylinders', cylinders, NULL::DOUBLE, price FROM cleaned_c WHERE cylinders IS NOT NULL
  UNION ALL SELECT 'drive', drive, NULL::DOUBLE, price FROM cleaned_c WHERE drive IS NOT NULL
  UNION ALL SELECT 'transmission', transmission, NULL::DOUBLE, price FROM cleaned_c WHERE transmission IS NOT NULL
  UNION ALL SELECT 'paint_color', paint_color, NULL::DOUBLE, price FROM cleaned_c WHERE paint_color IS NOT NULL
  UNION ALL SELECT 'price_range', price_range, NULL::DOUBLE, price FROM cleaned_c WHERE price_range IS NOT NULL
  UNION ALL SELECT 'year_range', year_range, NULL::DOUBLE, price FROM cleaned_c WHERE year_range IS NOT NULL
  UNION ALL SELECT 'odometer_range', odometer_range, NULL::DOUBLE, price FROM cleaned_c WHERE odometer_range IS NOT NULL),
counts AS (SELECT dimension, key_text, key_num, count(*) AS n FROM cells GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, key_num, key_text) AS rn
           FROM counts),
bars AS (
  SELECT dimension, key_text, key_num, false AS is_other, n, rn FROM ranked WHERE rn <= 15
  UNION ALL
  SELECT dimension, NULL, NULL, true, sum(n), NULL FROM ranked WHERE rn > 15 GROUP BY dimension)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY is_other DESC, rn DESC) AS INTEGER) AS position,
       key_text, key_num, is_other, CAST(n AS BIGINT) AS listing_count
FROM bars"""
)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts and mean price per UTC posting month."""
    return trends.monthly_listing_volume(cleaned_adverts(spark, data_dir))


MONTHLY_LISTING_VOLUME_SQL = (
    _W
    + """SELECT posting_year, posting_month, count(*) AS listing_count, avg(price) AS price
FROM cleaned WHERE posting_date IS NOT NULL GROUP BY posting_year, posting_month"""
)


def overview_pie_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both overview pies (price and model-year buckets) from one scan."""
    return summaries.bucket_shares(cleaned_adverts(spark, data_dir), (PRICE_BUCKETS, YEAR_BUCKETS))


OVERVIEW_PIES_SQL = (
    _W
    + """, pairs AS (SELECT 'price_range' AS pie, price_range AS bucket FROM cleaned
               UNION ALL SELECT 'year_range', year_range FROM cleaned)
SELECT pie, bucket, count(*) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pie) AS share
FROM pairs WHERE bucket IS NOT NULL GROUP BY pie, bucket"""
)


def frequent_models(
    spark: SparkSession, data_dir: str, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Most listed models with their counts (heavy hitters)."""
    return summaries.heavy_hitters(cleaned_adverts(spark, data_dir), "model", support, error)


def ranked_dimension_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and total price per value of every dimension, each largest first."""
    return trends.ranked_summaries(trend_view(spark, data_dir))


RANKED_SUMMARIES_SQL = (
    _W
    + ", "
    + _DIMENSION_CELLS_SQL.replace(" AND year BETWEEN 2000 AND 2021", "")
    + """, groups AS (SELECT dimension, key_text, key_num, count(*) AS n, avg(price) AS mean, sum(price) AS total
  FROM cells GROUP BY dimension, key_text, key_num),
long AS (SELECT dimension, 'count' AS aggregate, key_text, key_num, CAST(n AS DOUBLE) AS value FROM groups
  UNION ALL SELECT dimension, 'mean', key_text, key_num, mean FROM groups
  UNION ALL SELECT dimension, 'sum', key_text, key_num, total FROM groups)
SELECT dimension, aggregate, row_number() OVER (PARTITION BY dimension, aggregate
         ORDER BY value DESC, key_text, key_num) AS position, key_text, key_num, value
FROM long"""
)
