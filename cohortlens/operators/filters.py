"""Validity and eligibility filters over a metric frame.

Validity keeps statistically reliable rows (enough volume in the
denominator); eligibility applies business gates (site exclusions and simple
column rules).  Missing columns and malformed rules fail while the plan is
built, before any row is read.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from typing import Any, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"missing column(s): {', '.join(missing)}")


def validity_predicate(den_col: str, denominator_limit) -> Column:
    """``den >= int(limit)``; a null denominator fails."""
    return F.col(den_col) >= F.lit(int(denominator_limit))


def apply_validity(df: DataFrame, denominator_limit=None, den_col: str = "den") -> DataFrame:
    """Keep rows whose denominator reaches ``int(denominator_limit)``.

    No limit returns the frame unchanged; a missing denominator column is an
    error when a limit is given.
    """
    if denominator_limit is None:
        return df
    _require(df, den_col)
    return df.where(validity_predicate(den_col, denominator_limit))


def site_exclusion_predicate(site_col: str, patterns: Iterable[str]) -> Column:
    """True for rows whose site matches none of ``patterns``.

    Patterns are regular expressions found anywhere in the site, ignoring case
    with Unicode case folding.  A null site never matches, so it is kept.
    """
    keep = F.lit(True)
    for pattern in patterns:
        hit = F.coalesce(F.col(site_col).rlike("(?iu)" + str(pattern)), F.lit(False))
        keep = keep & ~hit
    return keep


def exclude_sites(df: DataFrame, patterns: Iterable[str] | None, site_col: str = "site") -> DataFrame:
    """Drop rows whose site matches any exclusion pattern (see ``site_exclusion_predicate``)."""
    patterns = list(patterns or [])
    if not patterns:
        return df
    _require(df, site_col)
    return df.where(site_exclusion_predicate(site_col, patterns))


_OPS = {
    "==": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


@dataclass(frozen=True)
class ColumnRule:
    """One eligibility rule: ``column op value``."""

    column: str
    op: str
    value: Any

    @classmethod
    def parse(cls, rule) -> "ColumnRule":
        if isinstance(rule, ColumnRule):
            return rule
        if not isinstance(rule, Mapping):
            raise ValueError("each column rule must be a mapping with keys column, op, value")
        column, op = rule.get("column"), rule.get("op")
        if not column or op is None:
            raise ValueError(f"invalid column rule: {rule!r}")
        if op not in _OPS:
            raise ValueError(f"unsupported operator {op!r}; supported: {sorted(_OPS)}")
        return cls(column, op, rule.get("value"))

    def predicate(self) -> Column:
        c = F.col(self.column)
        if self.op == "!=":
            # A null differs from every value, so it passes.
            return c.isNull() | (c != F.lit(self.value))
        return _OPS[self.op](c, F.lit(self.value))


def column_rules_predicate(df: DataFrame, rules) -> Column:
    """AND of all rules, validated against ``df``'s columns."""
    keep = F.lit(True)
    for raw in rules or []:
        rule = ColumnRule.parse(raw)
        if rule.column not in df.columns:
            raise KeyError(f"column rule references missing column: {rule.column}")
        keep = keep & rule.predicate()
    return keep


def apply_column_rules(df: DataFrame, rules) -> DataFrame:
    """Keep rows passing every ``{column, op, value}`` rule.

    ``!=`` keeps null rows; the other operators drop them.  No rules changes
    nothing.
    """
    rules = list(rules or [])
    if not rules:
        return df
    return df.where(column_rules_predicate(df, rules))


def eligibility_predicate(df: DataFrame, site_exclude=None, rules=None, site_col: str = "site") -> Column:
    """The eligibility test as one predicate (site exclusions AND column rules)."""
    keep = F.lit(True)
    if site_exclude:
        _require(df, site_col)
        keep = keep & site_exclusion_predicate(site_col, site_exclude)
    if rules:
        keep = keep & column_rules_predicate(df, rules)
    return keep


def apply_eligibility(df: DataFrame, site_exclude=None, rules=None, site_col: str = "site") -> DataFrame:
    """Site exclusions, then column rules; blank settings change nothing."""
    df = exclude_sites(df, site_exclude, site_col)
    return apply_column_rules(df, rules)


def keep_flagged(df: DataFrame, comparison: str) -> DataFrame:
    """Keep rows the named comparison flagged (``<comparison>__is_outlier`` true)."""
    flag = f"{comparison}__is_outlier"
    if flag not in df.columns:
        raise KeyError(f"no flag column {flag!r}: comparison {comparison!r} has no selection")
    return df.where(F.col(flag) == F.lit(True))
