"""Missing-value rules applied when adverts are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "missing", as pandas reads them by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def text_or_null(column: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text, or null when it equals a missing-value token exactly."""
    return F.when(column.isin(*tokens), F.lit(None).cast("string")).otherwise(column)


def number_or_null(column: Column) -> Column:
    """The number, or null when it is NaN."""
    return F.when(F.isnan(column), F.lit(None).cast("double")).otherwise(column)


def apply_missing_rules(df: DataFrame) -> DataFrame:
    """Null every missing-value token and NaN; make ``year`` an integer.

    Columns keep their names and order and rows are neither added nor removed.
    The rules are plain column expressions, so they run inside the scan's
    generated code and work on a stream as well as on a batch.
    """
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = text_or_null(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = number_or_null(c)
        if field.name == "year":
            c = c.cast("int")
        exprs.append(c.alias(field.name))
    return df.select(*exprs)
