"""Every version of every advert, and the market as it stood on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.missing import number_or_null
from lotwise.operators.browse import with_position
from lotwise.operators.cleaning import PRICE_CAP, price_rule
from lotwise.operators.revisions import ACTIVE
from lotwise.operators.summaries import COUNT


def listing_history(adverts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Versions of every advert with the span of time in which each held.

    An advert's own row is its version at ``scraped_at``; every change of the
    feed adds one, also when no advert has its id.  A version without a price
    keeps the latest earlier one.  Copies of an advert or a change count once.
    """
    own = adverts.dropDuplicates(["listing_id"]).select(
        "listing_id",
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(ACTIVE).alias("status"),
        "price",
        F.col("scraped_at").alias("valid_from"),
    )
    changes = revisions.dropDuplicates(["revision_id"]).select(
        "listing_id", "revision_id", "status", number_or_null(F.col("price")).alias("price"), F.col("revised_at").alias("valid_from")
    )
    in_time = Window.partitionBy("listing_id").orderBy("valid_from", F.asc_nulls_first("revision_id"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return own.unionByName(changes).select(
        "listing_id",
        F.row_number().over(in_time).alias("version"),
        "revision_id",
        "status",
        F.last("price", ignorenulls=True).over(so_far).alias("price"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def daily_state_prices(history: DataFrame, adverts: DataFrame) -> DataFrame:
    """Adverts on the market at the end of each UTC day, and their mean price, per state.

    An advert enters and leaves a state's total on the days its versions say, so
    no advert is repeated for each day that it is listed.  Totals are decimals:
    what is added and later taken away leaves no rounding error behind.
    """
    last_day = history.agg(F.max(utc_day(F.col("valid_from")))).first()[0]
    day, next_day = utc_day(F.col("valid_from")), utc_day(F.col("valid_to"))
    listed = (F.col("status") == ACTIVE) & price_rule(F.col("price"))
    # A version that another replaces on the same day is not there at its end.
    spans = history.where(listed & (F.col("valid_to").isNull() | (day < next_day))).select(
        "listing_id", F.col("price").cast("decimal(20,9)").alias("price"), day.alias("first"), next_day.alias("end")
    )
    states = adverts.where(F.col("state").isNotNull()).select("listing_id", F.upper("state").alias("state"))
    entries = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("adverts"), F.col("price").alias("amount")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("adverts"), (-F.col("price")).alias("amount")),
    )
    moves = (
        spans.join(states.dropDuplicates(["listing_id"]), "listing_id")
        .select("state", F.inline(entries))
        .where(F.col("day").isNotNull())
        .groupBy("state", "day")
        .agg(F.sum("adverts").alias("adverts"), F.sum("amount").alias("amount"))
    )
    # One row per state and day with a change.
    by_day = Window.partitionBy("state").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    totals = moves.select(
        "state", "day", until.alias("until"), F.sum("adverts").over(by_day).alias(COUNT), F.sum("amount").over(by_day).alias("amount")
    )
    return totals.where(F.col(COUNT) > 0).select(
        F.explode(F.sequence("day", "until")).alias("day"),
        "state",
        COUNT,
        (F.col("amount").cast("double") / F.col(COUNT)).alias("price"),
    )


def reposted_vehicles(listings: DataFrame) -> DataFrame:
    """Adverts of vehicles that were advertised more than once, in order, with the change of price.

    Adverts with the same VIN show the same vehicle; case and spaces around it do not
    matter, and adverts without one are left out.  ``listings`` may hold copies of an
    advert.  An advert whose price fails the cleaning rule keeps its place with a null price.
    """
    vin = F.upper(F.trim("VIN"))
    price = F.when(price_rule(F.col("price")), F.col("price"))
    adverts = listings.select("listing_id", vin.alias("vin"), "scraped_at", price.alias("price")).where(F.col("vin") != "")
    order = Window.partitionBy("vin").orderBy("scraped_at", "listing_id")
    numbered = adverts.dropDuplicates(["listing_id"]).select(
        "listing_id", "vin", F.row_number().over(order).cast("int").alias("advert_number"), "scraped_at", "price",
        F.lag("listing_id").over(order).alias("previous_listing_id"), (F.col("price") - F.lag("price").over(order)).alias("price_change"),
        F.lead("listing_id").over(order).alias("_next"),
    )
    return numbered.where("previous_listing_id is not null or _next is not null").drop("_next")


def sale_discounts(versions: DataFrame, listings: DataFrame) -> DataFrame:
    """Per vehicle model, how far sold adverts came down from their first price.

    ``versions`` is :func:`listing_history`.  An advert's first and last price are those
    of its earliest and latest version up to its first sale; it counts if both are above
    0 and below the cap.  The median is read off a global order of the discounts,
    so a model with very many sales is no load for one task.
    """
    own = Window.partitionBy("listing_id")
    sale = F.min(F.when(F.col("status") == "sold", F.col("version"))).over(own)
    until_sale = versions.withColumn("sale", sale).where(F.col("version") <= F.col("sale"))
    usable = (F.col("price") > 0) & (F.col("price") < PRICE_CAP)
    priced = until_sale.where(usable).groupBy("listing_id").agg(
        F.min_by("price", "version").alias("first_price"), F.max_by("price", "version").alias("last_price")
    )
    models = listings.where(F.col("model").isNotNull()).select("listing_id", "model").dropDuplicates(["listing_id"])
    sold = priced.join(models, "listing_id").select(
        "model", (F.col("last_price") < F.col("first_price")).alias("reduced"), (1 - F.col("last_price") / F.col("first_price")).alias("discount")
    )
    placed = with_position(sold, [F.asc("model"), F.asc("discount")])
    totals = placed.groupBy("model").agg(
        F.count(F.lit(1)).alias("sold_count"), F.count_if("reduced").alias("reduced_count"), F.min("position").alias("start")
    )
    middle = F.array(*[F.col("start") + F.floor((F.col("sold_count") - 1 + more) / 2) for more in (0, 1)])
    medians = totals.withColumn("position", F.explode(middle)).join(placed.select("position", "discount"), "position")
    return medians.groupBy("model", "sold_count", "reduced_count").agg(F.avg("discount").alias("median_discount"))
