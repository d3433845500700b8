"""Comparing asking prices of like vehicles, and estimating what a vehicle should cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.summaries import COUNT

# Parts that adverts are dealt to; a part's estimates come from the other parts.
FOLDS = 5
# Prices below this many dollars are placeholders that teach nothing.
LEAST_PLAUSIBLE = 100.0
# Adverts of average price that every group is credited with, so that small ones stay near the average.
PRIOR_ADVERTS = 3.0


def like_for_like_state_prices(cleaned: DataFrame) -> DataFrame:
    """Mean price per state against the mean price of the same models and years everywhere.

    Adverts without model, year or state, and models of a year that are offered in
    one state only, are left out.  ``price_level`` above 1 means dearer than the
    market.  Adverts are summed per model, year and state before anything is compared.
    """
    known = cleaned.where(F.col("model").isNotNull() & F.col("year").isNotNull() & F.col("state").isNotNull())
    sums = known.groupBy("model", "year", "state").agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("total"))
    like = Window.partitionBy("model", "year")
    compared = sums.select(
        "state", "rows", "total", (F.sum("total").over(like) / F.sum("rows").over(like)).alias("market"), F.count(F.lit(1)).over(like).alias("states")
    ).where(F.col("states") > 1)
    states = compared.groupBy("state").agg(
        F.sum("rows").alias(COUNT), (F.sum("total") / F.sum("rows")).alias("price"),
        (F.sum(F.col("rows") * F.col("market")) / F.sum("rows")).alias("expected_price"),
    )
    return states.withColumn("price_level", F.when(F.col("expected_price") != 0, F.col("price") / F.col("expected_price")))


def price_estimates(unique: DataFrame) -> DataFrame:
    """What each advert's vehicle should cost, from the prices of other adverts.

    ``unique`` has one cleaned row per ``listing_id``.  The logarithm of a price is taken
    as an average plus an effect of the model year and one of the vehicle model.
    Adverts are dealt to folds by id, and those of a fold are estimated from the
    other folds only, so no advert's own price plays a part.  All effects come from
    one aggregate per model, year and fold.  A missing model or year is a group of
    its own; without any other advert the estimate is 1 dollar.
    """
    details = unique.select(
        "listing_id", "price", F.coalesce("model", F.lit("")).alias("model"), F.coalesce("year", F.lit(0)).alias("year"),
        F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    worth = F.log("price")
    of = lambda fold: F.col("fold") == fold
    part = lambda fold: F.struct(
        F.lit(fold).alias("fold"), F.count_if(~of(fold)).alias("rows"), F.coalesce(F.sum(F.when(~of(fold), worth)), F.lit(0.0)).alias("total")
    )
    plausible = details.where(F.col("price") >= LEAST_PLAUSIBLE)
    others = plausible.groupBy("model", "year").agg(F.array(*map(part, range(FOLDS))).alias("parts")).select("model", "year", F.inline("parts"))
    others = others.where(F.col("rows") > 0)

    effect = lambda expected: F.sum(F.col("total") - F.col("rows") * expected) / (F.sum("rows") + PRIOR_ADVERTS)
    means = others.groupBy("fold").agg((F.sum("total") / F.sum("rows")).alias("average"))
    dated = others.join(F.broadcast(means), "fold")
    years = dated.groupBy("fold", "year").agg((F.first("average") + effect(F.col("average"))).alias("of_year"))
    models = others.join(years, ["fold", "year"]).groupBy("fold", "model").agg(effect(F.col("of_year")).alias("of_model"))
    joined = details.join(F.broadcast(means), "fold", "left").join(years, ["fold", "year"], "left").join(models, ["fold", "model"], "left")
    estimate = F.exp(F.coalesce("of_year", "average", F.lit(0.0)) + F.coalesce("of_model", F.lit(0.0)))
    return joined.select("listing_id", "price", estimate.alias("estimated_price"), (F.col("price") - estimate).alias("price_gap"))
