"""Readers: source tables with declared schemas, cohort files and SQL text sources."""

from cohortlens.sources.tables import TABLE_SCHEMAS, read_table, scan_table, SchemaMismatch
from cohortlens.sources.cohort_files import read_cohort_file, read_cohort_ids
from cohortlens.sources.sql_source import metric_from_sql, MissingParameter

__all__ = ["TABLE_SCHEMAS", "read_table", "scan_table", "SchemaMismatch",
           "read_cohort_file", "read_cohort_ids", "metric_from_sql", "MissingParameter"]
