"""Comparing a cohort with other metrics.

A comparison metric is computed only for the cohort's agents (a semi-join
placed before its aggregate), its columns are prefixed with the comparison's
name, and it is joined back to every cohort row.  A flag then marks every row
of an agent whom the comparison places in its own selected tail, ranking the
joined rows themselves.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.selection import Selection, select_tail, select_tail_by_group


def distinct_ids(df: DataFrame, id_col: str = "expert_id") -> DataFrame:
    """One row per distinct non-null id."""
    if id_col not in df.columns:
        raise KeyError(f"missing id column {id_col!r}")
    return df.select(id_col).where(F.col(id_col).isNotNull()).distinct()


def restrict_to_ids(df: DataFrame, ids: DataFrame, id_col: str = "expert_id",
                    ids_col: str | None = None) -> DataFrame:
    """Keep rows of ``df`` whose id is in ``ids`` (a left semi-join; never multiplies rows)."""
    ids_col = ids_col or id_col
    keys = ids.select(F.col(ids_col).alias("__id"))
    return df.join(keys, df[id_col] == keys["__id"], "left_semi")


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ("expert_id",)) -> DataFrame:
    """Prefix every column except ``keep`` with ``prefix``."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename columns by ``mapping``; names not in the frame are ignored."""
    mapping = {k: v for k, v in (mapping or {}).items() if k in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df


def join_comparison(cohort: DataFrame, comparison: DataFrame, name: str,
                    on: Sequence[str] = ("expert_id",), how: str = "left") -> DataFrame:
    """Join a comparison frame, prefixed ``<name>__``, to the cohort on ``on``.

    A cohort row matching k comparison rows appears k times; with a left join
    an unmatched row appears once with null comparison columns.
    """
    on = list(on)
    comp = prefix_columns(comparison, f"{name}__", keep=on)
    return cohort.join(comp, on=on, how=how)


def flag_comparison(df: DataFrame, name: str, selection: Selection | Mapping[str, Selection], id_col: str = "expert_id",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``<name>__is_outlier``: true on every row of an id selected by the comparison.

    Candidates are the joined rows with non-null id, comparison calc and den;
    they are ranked among themselves (within ``group_cols``), repeated joined
    rows included.  Rows with no comparison values are false, and all are
    false when there are no candidates.  A mapping gives each value of the one
    group column its own selection.
    """
    calc, den, flag = f"{name}__calc", f"{name}__den", f"{name}__is_outlier"
    for c in (id_col, calc, den):
        if c not in df.columns:
            raise KeyError(f"missing column {c!r} for comparison {name!r}")
    group_cols = list(group_cols)
    candidates = df.select(*group_cols, id_col, calc, den).where(
        F.col(id_col).isNotNull() & F.col(calc).isNotNull() & F.col(den).isNotNull())
    if isinstance(selection, Mapping):
        chosen = select_tail_by_group(candidates, selection, *group_cols, calc_col=calc, den_col=den)
    else:
        chosen = select_tail(candidates, selection, calc_col=calc, den_col=den, group_cols=group_cols)
    keys = [*group_cols, id_col]
    hits = chosen.select(*keys).distinct().withColumn(flag, F.lit(True))
    out = df.join(hits, on=keys, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.select(*df.columns, flag)


def promote_metrics(df: DataFrame, name: str, keep_original: bool = True,
                    metric_cols: Sequence[str] = ("num", "den", "calc")) -> DataFrame:
    """Make ``<name>__num/den/calc`` the main metric columns.

    The originals become ``primary__*`` (or are dropped), placed after the
    other columns and followed by the promoted values.  ``<name>__num`` is
    optional; den and calc are required.
    """
    src = {m: f"{name}__{m}" for m in metric_cols}
    for m in ("den", "calc"):
        if src.get(m) not in df.columns:
            raise KeyError(f"cannot promote {name!r}: missing column {src.get(m)!r}")
    rest = [F.col(c) for c in df.columns if c not in metric_cols]
    originals = []
    if keep_original:
        originals = [F.col(m).alias(f"primary__{m}") for m in metric_cols
                     if m in df.columns and f"primary__{m}" not in df.columns]
    promoted = [F.col(src[m]).alias(m) for m in metric_cols if src[m] in df.columns]
    return df.select(*rest, *originals, *promoted)
