"""DuckDB SQL stating what a report returns, kept beside the reports as ``sql/<report>.sql``.

Each statement reads the source tables registered as views under their own
names.  DuckDB rounds some double halves differently from Spark, so the
statements round through a decimal made from the double's shortest text,
which is the rule the reports follow (half away from zero).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def result_sql(report_name: str) -> str | None:
    """The SQL of a report (by function name), or ``None`` if it has none."""
    path = os.path.join(SQL_DIR, f"{report_name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
