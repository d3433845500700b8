"""Adverts against the market-region table: price summary and validation.

The region table is a small dimension.  Joins against it are plain equi-joins
on ``region_url``: Spark broadcasts it while its estimated size stays under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond that.  The price summary aggregates before joining, so the join sees
one row per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.cleaning import price_rule
from lotwise.operators.summaries import COUNT

UNKNOWN_REGION = "unknown_region"
MISSING_STATE = "missing_state"
STATE_MISMATCH = "state_mismatch"


def region_price_summary(listings: DataFrame, regions: DataFrame) -> DataFrame:
    """Adverts and mean price per known region, for adverts passing the price rule."""
    per_region = (
        listings.where(price_rule(F.col("price")))
        .groupBy("region_url")
        .agg(F.count(F.lit(1)).alias(COUNT), F.avg("price").alias("price"))
    )
    names = regions.select("region_url", "region", F.upper(F.col("state")).alias("state"))
    return per_region.join(names, "region_url", "inner").select(
        "region_url", "region", "state", COUNT, "price"
    )


def listing_region_validation(listings: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per advert row and failed check.

    ``unknown_region``: the region URL matches no region.  ``missing_state``:
    the advert has no state.  ``state_mismatch``: the region is known, the
    advert has a state and the two differ ignoring case.
    """
    known = regions.select(
        "region_url", F.col("state").alias("region_state"), F.lit(True).alias("_known")
    )
    joined = listings.select("listing_id", "region_url", "state").join(known, "region_url", "left")
    is_known = F.col("_known").isNotNull()
    checks = F.array(
        F.when(~is_known, F.lit(UNKNOWN_REGION)),
        F.when(F.col("state").isNull(), F.lit(MISSING_STATE)),
        F.when(
            is_known
            & F.col("state").isNotNull()
            & (F.upper(F.col("state")) != F.upper(F.col("region_state"))),
            F.lit(STATE_MISMATCH),
        ),
    )
    return (
        joined.select(
            "listing_id",
            F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"),
            F.col("state").alias("listing_state"),
            "region_state",
        )
    )
