"""Cohort jobs: one job, a batch of jobs, or one job for every week of a span.

A job is a metric source plus settings.  Its stages, all lazy:

    metric -> validity -> eligibility -> tail selection -> labels
           -> comparisons (computed for the cohort's agents, flagged)
           -> shaping (keep flagged rows, promote a comparison's metric)
           -> enrichments (looked up for the final agents) -> write

Batches put many single-metric jobs into one plan: the facts are scanned once,
matched to a small table of job settings, aggregated per job and ranked
within each job.  A weekly backfill does the same with overlapping windows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.operators.compare import distinct_ids, flag_comparison, join_comparison, promote_metrics
from cohortlens.operators.enrich import join_enrichment
from cohortlens.operators.filters import (ColumnRule, apply_column_rules, column_rules_predicate, exclude_sites,
                                          keep_flagged, site_exclusion_predicate, validity_predicate)
from cohortlens.operators.labels import add_labels
from cohortlens.operators.selection import Selection, case_of, extremeness, select_tail, select_tail_by_group
from cohortlens.plans.lookups import RecordingScope, longest_call_links_by_job
from cohortlens.plans.ratio_metric import METRIC_KEYS, daily_sums, facts_in_window, weighted_facts
from cohortlens.operators.aggregate import ratio_of_sums
from cohortlens.session import materialize
from cohortlens.sinks.versioned import read_written, write_groups_versioned


@dataclass(frozen=True)
class Labels:
    """Constants written on every cohort row."""

    cohort: str = ""
    coaching_override: str = ""
    recording_link: str = ""


@dataclass(frozen=True)
class Comparison:
    """A second metric computed for the cohort's agents and joined to the cohort.

    ``metric`` maps the cohort's distinct ids (a one-column frame) to the
    comparison frame.  With ``selection`` the joined rows are ranked and
    ``<name>__is_outlier`` added.
    """

    name: str
    metric: Callable[[DataFrame], DataFrame]
    selection: Selection | None = None
    on: tuple[str, ...] = ("expert_id",)
    how: str = "left"


@dataclass(frozen=True)
class Enrichment:
    """A lookup for the final agents, renamed by ``map_columns`` and joined on ``on``."""

    name: str
    lookup: Callable[[DataFrame], DataFrame]
    map_columns: Mapping[str, str] | None = None
    on: tuple[str, ...] = ("expert_id",)
    how: str = "left"


@dataclass(frozen=True)
class Shaping:
    """Output shaping: keep rows a comparison flagged, and/or promote its metric."""

    filter_to: str | None = None
    promote: str | None = None
    keep_original: bool = True


@dataclass(frozen=True)
class Job:
    """One cohort job."""

    name: str
    metric: Callable[[], DataFrame]
    selection: Selection
    denominator_limit: float | None = None
    site_exclude: tuple[str, ...] = ()
    rules: tuple = ()
    labels: Labels = Labels()
    comparisons: tuple[Comparison, ...] = ()
    shaping: Shaping = Shaping()
    enrichments: tuple[Enrichment, ...] = ()
    id_col: str = "expert_id"
    site_col: str = "site"
    calc_col: str = "calc"
    den_col: str = "den"


_STAGES = ("rows_raw", "rows_valid", "rows_eligible")
_COUNTS = "job string, status string, rows_raw long, rows_valid long, rows_eligible long, rows_out long"


def _stages(valid: Column, eligible: Column, within: Column | None = None, suffix: str = "") -> list[Column]:
    """Counts of rows after the metric, validity and eligibility stages."""
    conditions = (F.lit(True), valid, valid & eligible)
    return [F.count_if(F.coalesce(c if within is None else c & within, F.lit(False))).alias(name + suffix)
            for name, c in zip(_STAGES, conditions)]


@dataclass
class JobResult:
    """Lazy frames of every stage of one job."""

    name: str
    raw: DataFrame
    valid_pred: Column
    eligible_pred: Column
    cohort: DataFrame
    seen: Observation | None = None
    status: str = "success"

    def counts(self, written: DataFrame | None = None) -> DataFrame:
        """One row: job, status and the row counts after each stage.

        The first three counts were taken while the metric frame was written.
        ``written`` is the cohort as written, if it was; counting its rows is cheap.
        """
        staged = self.seen.get if self.seen else self.raw.agg(*_stages(self.valid_pred, self.eligible_pred)).first().asDict()
        rows = [(self.name, self.status, *(staged[c] for c in _STAGES), (written or self.cohort).count())]
        return self.raw.sparkSession.createDataFrame(rows, _COUNTS)


def _check_settings(job: Job, raw: DataFrame) -> None:
    job.selection.normalized()
    for c in (job.calc_col, job.den_col):
        if c not in raw.columns:
            raise KeyError(f"job {job.name!r}: metric frame lacks column {c!r}")
    for r in job.rules:
        ColumnRule.parse(r)


def run_job(job: Job, checkpoint: bool = True) -> JobResult:
    """Build the plan of one job.

    With ``checkpoint`` the metric frame is materialised once in the shared
    checkpoint folder, so the cohort, its ranking and the stage counts all
    read it instead of scanning the source tables again.
    """
    raw = job.metric()
    _check_settings(job, raw)
    valid_pred = F.lit(True) if job.denominator_limit is None else validity_predicate(job.den_col, job.denominator_limit)
    elig_pred = F.lit(True)
    if job.site_exclude:
        elig_pred = elig_pred & site_exclusion_predicate(job.site_col, job.site_exclude)
    if job.rules:
        elig_pred = elig_pred & column_rules_predicate(raw, job.rules)
    seen = Observation() if checkpoint else None
    if checkpoint:
        raw = materialize(raw.observe(seen, *_stages(valid_pred, elig_pred)))
    valid = raw if job.denominator_limit is None else raw.where(validity_predicate(job.den_col, job.denominator_limit))
    eligible = apply_column_rules(exclude_sites(valid, job.site_exclude, job.site_col), job.rules)
    selected = select_tail(eligible, job.selection, job.calc_col, job.den_col, checkpoint=not checkpoint)
    cohort = add_labels(selected, job.labels.cohort, job.labels.coaching_override, job.labels.recording_link)
    if checkpoint and (job.comparisons or job.enrichments):
        # The cohort is read again for its ids and for each join: rank it once.
        cohort = materialize(cohort)

    if job.comparisons:
        ids = distinct_ids(cohort, job.id_col)
        for comp in job.comparisons:
            cohort = join_comparison(cohort, comp.metric(ids), comp.name, comp.on, comp.how)
            if comp.selection is not None:
                cohort = flag_comparison(cohort, comp.name, comp.selection, job.id_col)
    if job.shaping.filter_to:
        cohort = keep_flagged(cohort, job.shaping.filter_to)
    if job.shaping.promote:
        cohort = promote_metrics(cohort, job.shaping.promote, job.shaping.keep_original)
    if job.enrichments:
        final_ids = distinct_ids(cohort, job.id_col)
        for enr in job.enrichments:
            cohort = join_enrichment(cohort, enr.lookup(final_ids), enr.on, enr.how, enr.map_columns)

    return JobResult(job.name, raw, valid_pred, elig_pred, cohort, seen)


# ------------------------------------------------------------------ batches

@dataclass(frozen=True)
class RatioJob:
    """A single-metric job over the daily facts, as run in a batch."""

    name: str
    metric: str
    client: str
    selection: Selection
    denominator_limit: float | None = 1
    site_exclude: tuple[str, ...] = ()
    rules: tuple = ()
    labels: Labels = Labels()

    def check(self) -> None:
        self.selection.normalized()
        for r in self.rules:
            rule = ColumnRule.parse(r)
            if rule.column not in METRIC_KEYS + ["num", "den", "calc"]:
                raise KeyError(f"column rule references missing column: {rule.column}")


@dataclass
class BatchResult:
    """All cohorts of a batch as one job-tagged frame, with what their writing and counting needs."""

    cohorts: DataFrame
    jobs: Sequence[RatioJob]
    seen: Observation
    failed: dict[str, str] = field(default_factory=dict)

    def counts(self, written: DataFrame | None = None) -> DataFrame:
        """Per job: status and rows after the metric, validity, eligibility and in the cohort.

        Every job gets a row (zeros when it produced nothing).  The first three
        counts were taken while the metric frames were written; ``written`` are the
        cohorts as written, if they were.
        """
        out = {r["job"]: r["count"] for r in (written or self.cohorts).groupBy("job").count().collect()}  # one row per job
        staged = self.seen.get
        rows = [(j.name, "success", *(staged[f"{c}_{i}"] for c in _STAGES), out.get(j.name, 0)) for i, j in enumerate(self.jobs)]
        rows += [(name, "failed", 0, 0, 0, 0) for name in self.failed]
        return self.cohorts.sparkSession.createDataFrame(rows, _COUNTS)

    def write(self, root: str, run_date) -> DataFrame:
        """Write every job's cohort as its next version, most extreme row first, and the stage counts beside them.

        Returns the rows as written.
        """
        calc = "primary__calc" if "primary__calc" in self.cohorts.columns else "calc"
        ids = [F.col("expert_id").asc_nulls_last(), F.col("site").asc_nulls_first()]
        order = [extremeness({j.name: j.selection for j in self.jobs}, "job", calc), *ids]
        written = write_groups_versioned(self.cohorts, root, job_col="job", run_date=run_date, order=order)
        rows = read_written(self.cohorts.sparkSession, root, written, self.cohorts, job_col="job")
        self.counts(rows).coalesce(1).write.mode("append").parquet(f"{root}/stage_counts")
        return rows


def batch_metric_frames(facts: DataFrame, calendar: DataFrame | None, jobs: Sequence[RatioJob],
                        start: _dt.date, end: _dt.date) -> DataFrame:
    """Every job's metric frame from one scan of the facts, tagged by ``job``."""
    return tagged_metric_frames(facts, calendar, [((j.name,), j.metric, j.client) for j in jobs], ["job"], start, end)


def tagged_metric_frames(facts: DataFrame, calendar: DataFrame | None, wanted: Sequence[tuple[tuple, str, str]],
                         tags: Sequence[str], start: _dt.date, end: _dt.date) -> DataFrame:
    """The metric frames in ``wanted``, (tag values, metric, client) each, from one scan of the facts.

    The settings form a table with one row per frame -- bounded by the
    configuration, not the data -- so it is broadcast to the scan.
    """
    spec = facts.sparkSession.createDataFrame(
        [(*values, metric.lower(), client) for values, metric, client in wanted],
        "".join(f"{t} string, " for t in tags) + "__metric string, __client string")
    f = facts_in_window(facts, None, None, start, end)
    f = f.where(F.lower(F.col("metric")).isin(*{m.lower() for _, m, _ in wanted})
                & F.col("icp_client").isin(*{c for _, _, c in wanted}))
    tagged = f.join(F.broadcast(spec), (F.lower(f["metric"]) == spec["__metric"])
                    & (f["icp_client"] == spec["__client"]), "inner").drop("__metric", "__client")
    w = weighted_facts(tagged, calendar)
    return ratio_of_sums(w, [*tags, *METRIC_KEYS], F.col("numerator") * F.col("__w"),
                         F.col("denominator") * F.col("__w"))


def _start_batch(frames: DataFrame, jobs: Sequence[RatioJob], failed: Mapping[str, str] | None = None,
                 others: Column | None = None) -> tuple[BatchResult, DataFrame]:
    """Validity, eligibility, selection and labels of each job, in one plan.

    ``frames`` are written once and returned too; rows matching ``others`` are no
    job's own metric and only come along.
    """
    job, own = F.col("job"), F.lit(True) if others is None else ~others
    valid = case_of(job, {j.name: F.lit(True) if j.denominator_limit is None
                          else validity_predicate("den", j.denominator_limit) for j in jobs}, F.lit(False))
    eligible = case_of(job, {j.name: site_exclusion_predicate("site", j.site_exclude)
                             & column_rules_predicate(frames, j.rules) for j in jobs}, F.lit(False))
    seen = Observation()
    frames = materialize(frames.observe(seen, *(
        count for i, j in enumerate(jobs) for count in _stages(valid, eligible, own & (job == j.name), f"_{i}"))))
    selected = select_tail_by_group(frames.where(F.coalesce(own & valid & eligible, F.lit(False))),
                                    {j.name: j.selection for j in jobs}, "job", checkpoint=False)
    cohorts = selected.withColumns({
        label: case_of(job, {j.name: F.lit(getattr(j.labels, label)) for j in jobs}, F.lit(""))
        for label in ("cohort", "coaching_override", "recording_link")})
    return BatchResult(cohorts.select("job", *[c for c in cohorts.columns if c != "job"]), jobs, seen, dict(failed or {})), frames


def run_ratio_batch(facts: DataFrame, calendar: DataFrame | None, jobs: Sequence[RatioJob],
                    start: _dt.date, end: _dt.date, only: str | None = None) -> BatchResult:
    """Run single-metric jobs as one plan.

    A job whose settings are invalid is reported ``failed`` and left out; the
    others still run.  ``only`` picks one job by name (an unknown name is an error).
    Jobs must have different names.
    """
    if len({j.name for j in jobs}) < len(jobs):
        raise ValueError("two jobs have the same name")
    if only is not None:
        picked = [j for j in jobs if j.name == only]
        if not picked:
            raise KeyError(f"unknown job {only!r}")
        jobs = picked
    failed: dict[str, str] = {}
    good = []
    for j in jobs:
        try:
            j.check()
            good.append(j)
        except (KeyError, ValueError) as exc:
            failed[j.name] = str(exc)
    if not good:
        raise ValueError(f"every job failed: {failed}")
    return _start_batch(batch_metric_frames(facts, calendar, good, start, end), good, failed)[0]


def compare_batch(batch: BatchResult, comparison: DataFrame, name: str, selections: Mapping[str, Selection]) -> BatchResult:
    """Keep the rows of each job that the comparison flags, and promote its metric.

    ``comparison`` has the second metric of each ``job`` and agent, ``selections``
    the tail that flags for each job.  Rows are ranked within their job.
    """
    joined = materialize(join_comparison(batch.cohorts, comparison, name, on=("job", "expert_id")))
    flagged = flag_comparison(joined, name, selections, group_cols=["job"])
    return replace(batch, cohorts=promote_metrics(keep_flagged(flagged, name), name, keep_original=True))


@dataclass(frozen=True)
class FullJob:
    """A job of a batch with every stage: its own metric, a second one that must agree, and an example recording."""

    own: RatioJob
    compared_metric: str
    compared: Selection
    recordings: RecordingScope


def run_full_batch(facts: DataFrame, calendar: DataFrame | None, segments: DataFrame, tags: DataFrame,
                   jobs: Sequence[FullJob], name: str, start: _dt.date, end: _dt.date) -> BatchResult:
    """Run jobs with a comparison and a recording lookup as one plan.

    One scan of the facts serves both metrics of all jobs, and one scan of the
    calls all lookups; what differs between jobs is carried by small tables of
    settings.  ``name`` prefixes the compared columns.
    """
    own = [j.own for j in jobs]
    for j in own:
        j.check()
    wanted = [((j.name, "own"), j.metric, j.client) for j in own]
    wanted += [((j.own.name, "compared"), j.compared_metric, j.own.client) for j in jobs]
    compared = F.col("role") == "compared"
    batch, frames = _start_batch(tagged_metric_frames(facts, calendar, wanted, ["job", "role"], start, end), own, others=compared)
    batch = replace(batch, cohorts=batch.cohorts.drop("role"))
    batch = compare_batch(batch, frames.where(compared).drop("role"), name, {j.own.name: j.compared for j in jobs})
    cohorts = materialize(batch.cohorts)
    links = longest_call_links_by_job(segments, tags, {j.own.name: j.recordings for j in jobs}, start, end,
                                      cohorts.select("job", "expert_id"))
    return replace(batch, cohorts=join_enrichment(cohorts, links, on=("job", "expert_id")))


# ------------------------------------------------------------------ weeks

def fridays(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Every Friday from the first Friday on or after ``first`` to ``last``."""
    d = first + _dt.timedelta(days=(4 - first.weekday()) % 7)
    out = []
    while d <= last:
        out.append(d)
        d += _dt.timedelta(days=7)
    return out


def weekly_metric_frames(facts: DataFrame, calendar: DataFrame | None, metric: str | None, client: str | None,
                         first_friday: _dt.date, last_friday: _dt.date, days_back: int = 14) -> DataFrame:
    """The ratio metric for every week ending on a Friday, tagged ``week_end``.

    Without ``metric`` or ``client``, the frames of all of them.
    A week ending on Friday F covers F - ``days_back`` .. F, so windows overlap.
    Facts are first added up per agent and day; only these sums are sent to the
    (at most ``days_back // 7 + 1``) weeks that hold the day.
    """
    f = facts_in_window(facts, metric, client, first_friday - _dt.timedelta(days=days_back), last_friday)
    first_week = F.next_day(F.date_sub(F.col("date"), 1), "Fri")
    last_day = F.date_add(F.col("date"), days_back)  # with few days back, some days are in no week
    weeks = F.when(first_week <= last_day, F.sequence(first_week, F.greatest(first_week, last_day),
                                                      F.expr("INTERVAL 7 DAYS")))
    daily = daily_sums(f, calendar).withColumn("week_end", F.explode(weeks)).where(
        F.col("week_end").between(F.lit(first_friday), F.lit(last_friday)))
    return ratio_of_sums(daily, ["week_end", *METRIC_KEYS], "numerator", "denominator")


def weekly_cohorts(facts: DataFrame, calendar: DataFrame | None, job: RatioJob, first_friday: _dt.date,
                   last_friday: _dt.date, first_cohort: int, days_back: int = 14) -> DataFrame:
    """One job's cohort for every week, ranked within each week; cohort number rises by one a week."""
    job.check()
    raw = materialize(weekly_metric_frames(facts, calendar, job.metric, job.client, first_friday, last_friday,
                                           days_back))
    valid = raw if job.denominator_limit is None else raw.where(validity_predicate("den", job.denominator_limit))
    eligible = apply_column_rules(exclude_sites(valid, job.site_exclude), job.rules)
    selected = select_tail(eligible, job.selection, group_cols=["week_end"], checkpoint=False)
    if "percentile" not in selected.columns:
        selected = selected.withColumn("percentile", F.lit(None).cast("double"))
    weeks_after = F.floor(F.datediff(F.col("week_end"), F.lit(first_friday)) / 7).cast("int")
    labelled = add_labels(selected, "", job.labels.coaching_override, job.labels.recording_link)
    return labelled.withColumn("cohort", (F.lit(first_cohort) + weeks_after).cast("string"))


def union_tagged(frames: Mapping[str, DataFrame], job_col: str = "job") -> DataFrame:
    """Cohorts of jobs with different shapes as one table tagged by ``job_col``.

    Columns are matched by name; a column a job lacks is null on its rows.
    """
    if not frames:
        raise ValueError("no cohorts given")
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(job_col), *[F.col(c) for c in df.columns if c != job_col])
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
