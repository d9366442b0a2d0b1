"""String helpers: key normalisation, short codes, agent-day keys, id casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Trim and lower-case a key so that spellings of one key compare equal."""
    return F.lower(F.trim(_col(c)))


def leading_chars(c, n: int) -> Column:
    """First ``n`` characters as stored, without padding (a ``CHAR(n)`` cut)."""
    return F.substring(_col(c), 1, n)


def unit_letter(c) -> Column:
    """The first character after the first underscore; null if there is none."""
    s = _col(c)
    pos = F.instr(s, "_")
    after = F.substr(s, pos + F.lit(1), F.lit(1))
    return F.when((pos > 0) & (F.length(after) > 0), after)


def agent_day_key(agent, day) -> Column:
    """``<agent>-<yyyy-MM-dd>``; null when the agent is null."""
    return F.concat(_col(agent), F.lit("-"), F.date_format(_col(day), "yyyy-MM-dd"))


def digits_to_int(c) -> Column:
    """Decimal-digit text to a 32-bit integer, dropping leading zeros.

    Text that is not a run of decimal digits, or that overflows, gives null
    rather than an error.
    """
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))
