"""SQL text as a metric source.

A metric may come from any Spark SQL text with named parameter markers
(``:metric``, ``:start_date`` ...).  Values are bound by Spark as literals,
never spliced into the text.  Extra parameters win over the job's inputs.
"""

from __future__ import annotations

import re
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


class MissingParameter(KeyError):
    """A parameter the SQL text needs was not given."""


_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")


def parameter_names(sql_text: str) -> set[str]:
    """Named markers in the text (outside quoted strings)."""
    unquoted = re.sub(r"'(?:[^']|'')*'", "''", sql_text)
    return set(_MARKER.findall(unquoted))


def metric_from_sql(spark: SparkSession, sql_text: str, inputs: Mapping | None = None,
                    extra_params: Mapping | None = None, required: Iterable[str] | None = None) -> DataFrame:
    """Run ``sql_text`` with ``inputs`` overridden by ``extra_params``.

    Every name in ``required`` (by default every marker in the text) must be
    given, or ``MissingParameter`` is raised before anything runs.
    """
    params = {**(inputs or {}), **(extra_params or {})}
    needed = set(required) if required is not None else parameter_names(sql_text)
    missing = sorted(n for n in needed if n not in params)
    if missing:
        raise MissingParameter(f"missing SQL parameter(s): {', '.join(missing)}")
    used = {k: v for k, v in params.items() if k in parameter_names(sql_text)}
    return spark.sql(sql_text, args=used)
