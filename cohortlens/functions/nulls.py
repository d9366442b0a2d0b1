"""Default labels and presence flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_or(c, default: str) -> Column:
    """The value, or ``default`` when it is null (empty text is kept)."""
    return F.coalesce(_col(c), F.lit(default))


def present_flag(c) -> Column:
    """1 when the value is non-null, else 0."""
    return F.when(_col(c).isNotNull(), 1).otherwise(0)
