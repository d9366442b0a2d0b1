"""Writers: versioned cohort tables and overlap text files."""

from cohortlens.sinks.versioned import (VersionExists, read_cohort_versions, write_cohort_versioned,
                                       write_groups_versioned)
from cohortlens.sinks.overlap_files import write_overlap_tables

__all__ = ["read_cohort_versions", "write_cohort_versioned", "write_groups_versioned", "VersionExists",
           "write_overlap_tables"]
