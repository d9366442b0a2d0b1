"""Rounding, signs and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Spark's ``round`` on a double rounds the value's shortest decimal form
    half-up, so 1001/2000 (printed 0.5005) gives 0.501 and -0.5005 gives -0.501.
    """
    return F.round(_col(c).cast("double"), digits)


def ratio(num, den, digits: int | None = 3, zero_when_undefined: bool = True) -> Column:
    """``num / den`` in doubles, optionally rounded.

    The quotient is null when ``den`` is 0 or either side is null (never a
    division error, whatever the ANSI setting); with ``zero_when_undefined`` the
    null becomes 0, as a ratio metric reports it.
    """
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if digits is not None:
        q = round_half_away(q, digits)
    return F.coalesce(q, F.lit(0.0)) if zero_when_undefined else q


def sign_int(c) -> Column:
    """Sign of a number as an int -1, 0 or 1 (null stays null)."""
    return F.signum(_col(c)).cast("int")
