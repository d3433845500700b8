"""Range buckets: closed on the right, null stays null, ordered by their edges.

A value ``x`` falls in the first bucket whose upper edge satisfies
``x <= edge``; anything above the last edge falls in the final bucket.  Spark's
``Bucketizer`` and ``width_bucket`` put a value that sits on an edge in the
upper bin, so the buckets are written as a ``CASE`` chain instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BucketSpec:
    """Edges and labels of one bucketing; ``len(labels) == len(edges) + 1``."""

    name: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("a bucket spec needs one more label than edges")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("bucket edges must ascend")


# Price buckets in dollars.  The first label reads "<$5000" although a price of
# exactly 5000 belongs to it: the buckets are closed on the right.
PRICE_BUCKETS = BucketSpec(
    "price_range",
    (5000, 15000, 25000),
    ("<$5000", "$5000-15000", "$15000-25000", ">$25000"),
)

# Model-year buckets.
YEAR_BUCKETS = BucketSpec(
    "year_range",
    (2005, 2010, 2015),
    ("<2005", "2005-2010", "2010-2015", ">2015"),
)

# Odometer buckets in miles.
ODOMETER_BUCKETS = BucketSpec(
    "odometer_range",
    (40000, 80000, 120000),
    ("<40000", "40000-80000", "80000-120000", ">120000"),
)


def bucket_label(value: Column, spec: BucketSpec) -> Column:
    """Label of the bucket holding ``value``; null for a null value."""
    expr = F.when(value <= F.lit(spec.edges[0]), F.lit(spec.labels[0]))
    for edge, label in zip(spec.edges[1:], spec.labels[1:-1]):
        expr = expr.when(value <= F.lit(edge), F.lit(label))
    return expr.when(value > F.lit(spec.edges[-1]), F.lit(spec.labels[-1]))


def bucket_position(label: Column, spec: BucketSpec) -> Column:
    """1-based place of a label in the bucket order; null for other text."""
    position = F.array_position(F.array(*[F.lit(x) for x in spec.labels]), label)
    return F.when(position > 0, position.cast("int"))


def bucket_labels(spark: SparkSession, spec: BucketSpec) -> DataFrame:
    """The labels of a bucketing with their positions, as a four-row table."""
    return spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(spec.labels)],
        f"position int, {spec.name} string",
    )
