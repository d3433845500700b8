"""Ordinal codes for the recommender's categorical inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title status from worst to best: code 0 to 5.
TITLE_STATUS_LEVELS = ("missing", "parts only", "salvage", "lien", "rebuilt", "clean")

# Vehicle size from smallest to largest: code 0 to 3.
SIZE_LEVELS = ("sub-compact", "compact", "mid-size", "full-size")


def ordinal_code(value: Column, levels: tuple[str, ...]) -> Column:
    """0-based place of ``value`` in ``levels``; null for any other text or null.

    Matching is exact: case and surrounding blanks matter.
    """
    mapping = F.create_map(
        *[item for i, level in enumerate(levels) for item in (F.lit(level), F.lit(i))]
    )
    return F.try_element_at(mapping, value).cast("int")
