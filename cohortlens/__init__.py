"""cohortlens: pick and compare performance cohorts with Spark.

The library turns raw call-centre facts into ratio metrics per agent, keeps the
statistically valid and eligible rows, selects the best or worst tail by exact
percentile or by threshold, checks the cohort against other metrics, attaches
example recordings, measures how cohorts overlap and writes versioned cohort
tables.  Every step is a lazy ``DataFrame -> DataFrame`` transformation built
from Spark built-ins, so one job, a batch of jobs or a season of weeks runs as
a single distributed plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "reports"]
