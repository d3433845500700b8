"""Monthly fits of the recommender, and how its predictions held up.

Adverts are aggregated once, per model and posting month, into states that merge.
A fit as of a month is the sum of all earlier months, so every month's fit comes
from that one small table and never from the adverts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.timeparse import utc_month, utc_year, whole_minutes_between
from lotwise.operators import recommend

# A model this unlikely in a band is left out of its predictions.
LEAST_PROBABILITY = 1e-6
# Decimals of the joint probability that decide a model's rank.
RANK_DECIMALS = 12


def month_start(month: Column) -> Column:
    """Midnight UTC on the first of a month, counted as 12 * year + month - 1."""
    date = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)


def monthly_states(cleaned: DataFrame, low: float, high: float) -> DataFrame:
    """Per model and posting month: a state that merges, and the first advert priced in the band."""
    dated = cleaned.where(F.col("model").isNotNull() & F.col("posting_date").isNotNull())
    month = (utc_year(F.col("posting_date")) * 12 + utc_month(F.col("posting_date")) - 1).alias("month")
    in_band = F.min(F.when(F.col("price").between(low, high), F.col("posting_date")))
    return dated.groupBy("model", month).agg(*recommend.price_state(), in_band.alias("first_in_band"))


def _as_of_months(states: DataFrame) -> tuple[DataFrame, Window]:
    """States repeated for each cutoff at which they are their model's latest month."""
    by_month = Window.partitionBy("model").orderBy("month")
    last = states.agg(F.max("month").alias("last_month"))
    until = F.coalesce(F.lead("month").over(by_month), F.col("last_month"))
    return states.join(F.broadcast(last)).withColumn("until", until), by_month


def monthly_fits(states: DataFrame, top_models: int = recommend.TOP_MODELS) -> DataFrame:
    """The fit as of the first of every month after the earliest, from earlier adverts only."""
    dated, by_month = _as_of_months(states)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = dated.select("model", "month", "until", *recommend.merged_state(lambda total: total.over(so_far)))
    cutoffs = merged.where(F.col("until") > F.col("month")).withColumn("cutoff", F.explode(F.sequence(F.col("month") + 1, F.col("until"))))
    most = Window.partitionBy("cutoff").orderBy(F.desc("n"), F.asc("model"))
    kept = cutoffs.withColumn("place", F.row_number().over(most)).where(F.col("place") <= top_models)
    fitted = recommend.with_rates(kept.drop("month", "until", "place"))
    return fitted.select(month_start(F.col("cutoff")).alias("as_of"), *recommend.FIT_COLUMNS)


def next_in_band(states: DataFrame) -> DataFrame:
    """Per cutoff and model: its first advert priced in the band from the cutoff on, null if none."""
    dated, by_month = _as_of_months(states)
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    rows = dated.withColumn("next_posted", F.min("first_in_band").over(later)).where(F.col("until") > F.col("month"))
    cutoffs = rows.withColumn("cutoff", F.explode(F.sequence(F.col("month") + 1, F.col("until"))))
    return cutoffs.select(month_start(F.col("cutoff")).alias("as_of"), "model", "next_posted")


def backtest(fits: DataFrame, upcoming: DataFrame, low: float, high: float, alpha: float = 0.95) -> DataFrame:
    """Did each model's next advert in the band come within the wait predicted at each cutoff?

    ``fits`` are :func:`monthly_fits`, ``upcoming`` is :func:`next_in_band` for the
    same band.  Models less likely than one in a million, or without waits, are left out.
    """
    plain = recommend.band_scores(fits, low, high, alpha, by=("as_of",))
    thinned = recommend.band_scores(fits, low, high, alpha, thinning=True, by=("as_of",))
    waits = thinned.select("as_of", "model", F.col("wait_low_minutes").alias("thin_low"), F.col("wait_high_minutes").alias("thin_high"))
    likely = plain.where((F.col("cond_prob") >= LEAST_PROBABILITY) & F.col("wait_low_minutes").isNotNull())
    joined = likely.join(waits, ["as_of", "model"]).join(upcoming, ["as_of", "model"], "left")
    minutes = whole_minutes_between(F.col("as_of"), F.col("next_posted"))
    return joined.withColumn("observed_minutes", minutes).select(
        "as_of", "model", "cond_prob", "wait_low_minutes", "wait_high_minutes", "next_posted", "observed_minutes",
        F.col("observed_minutes").between(F.col("wait_low_minutes"), F.col("wait_high_minutes")).alias("within_interval"),
        F.col("observed_minutes").between(F.col("thin_low"), F.col("thin_high")).alias("within_thinned"),
    )


def recommendation_changes(fits: DataFrame, alpha: float = 0.95, k: int = recommend.RECOMMENDATIONS) -> DataFrame:
    """The recommended models of every band at each cutoff, with their ranks then and a month before."""
    scores = recommend.band_scores(recommend.with_bands(fits), "band_low", "band_high", alpha, by=("as_of",))
    order = Window.partitionBy("as_of", "band_low").orderBy(F.desc(F.round("joint_prob", RANK_DECIMALS)), F.asc("model"))
    likely = scores.where(F.col("cond_prob") >= LEAST_PROBABILITY).withColumn("place", F.row_number().over(order).cast("int"))
    top = likely.where(F.col("place") <= k)
    month = utc_year(F.col("as_of")) * 12 + utc_month(F.col("as_of")) - 1
    nothing = lambda kind: F.lit(None).cast(kind)
    now = F.struct(month.alias("month"), F.col("place").alias("now"), nothing("int").alias("before"), F.col("joint_prob").alias("joint"))
    then = F.struct((month + 1).alias("month"), nothing("int").alias("now"), F.col("place").alias("before"), nothing("double").alias("joint"))
    seen = top.select("band_low", "band_high", "model", F.explode(F.array(now, then)).alias("seen")).select("band_low", "band_high", "model", "seen.*")
    last = fits.agg(F.max(month).alias("last_month"))
    rows = seen.groupBy("month", "band_low", "band_high", "model").agg(
        F.max("now").alias("model_rank"), F.max("before").alias("previous_rank"), F.max("joint").alias("joint_prob")
    )
    return rows.join(F.broadcast(last), F.col("month") <= F.col("last_month")).select(
        month_start(F.col("month")).alias("as_of"), "band_low", "band_high", "model", "model_rank", "previous_rank", "joint_prob"
    )
