"""Cohort reports: single and compared jobs, batches, weeks, overlap and writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio
from cohortlens.operators.assignment import assign_first_layer
from cohortlens.operators.compare import distinct_ids, prefix_columns, promote_metrics, rename_columns, restrict_to_ids
from cohortlens.operators.filters import exclude_sites, keep_flagged
from cohortlens.operators.overlap import (compare_cohorts, membership_summary, pairwise_long, period_churn,
                                         presence_matrix, tag_cohorts)
from cohortlens.operators.selection import Selection, sort_extreme_first
from cohortlens.plans import checklist as ck
from cohortlens.plans.jobs import (BatchResult, Comparison, Enrichment, Job, Labels, RatioJob, Shaping, compare_batch, fridays,
                                   run_full_batch, run_job, run_ratio_batch, weekly_cohorts)
from cohortlens.plans.ratio_metric import facts_in_window, ratio_metric, stored_daily_sums, weighted_facts
from cohortlens.plans.settings_review import changed_by_cleaning, weekly_limit_table
from cohortlens.reports import calls as rc
from cohortlens.reports import weekly as cfg
from cohortlens.reports.metrics import metric_from_template, metric_ratio_for_cohort
from cohortlens.session import materialize, work_folder
from cohortlens.sinks.overlap_files import write_overlap_tables
from cohortlens.sinks.versioned import (cohort_folder, existing_versions, read_cohort_versions, read_written,
                                        write_cohort_versioned, write_groups_versioned)
from cohortlens.sources.tables import Tables

S, E = cfg.WINDOW_START, cfg.WINDOW_END
COHORT_COLUMNS = ["expert_id", "metric", "icp_client", "site", "num", "den", "calc", "percentile",
                  "cohort", "coaching_override", "recording_link"]


def ratio_job(spark: SparkSession, base: str, spec: RatioJob, **extra) -> Job:
    """A ``Job`` running a ratio-metric spec over the tables under ``base``."""
    t = Tables(spark, base)
    return Job(name=spec.name,
               metric=lambda: ratio_metric(t.metric_facts, t.pay_calendar, spec.metric, spec.client, S, E),
               selection=spec.selection, denominator_limit=spec.denominator_limit,
               site_exclude=spec.site_exclude, rules=spec.rules, labels=spec.labels, **extra)


def publish(spark: SparkSession, job: Job, out_root: str | None = None) -> DataFrame:
    """Run a job, write its cohort as the next version below ``out_root``, and return the written rows.

    The most extreme row comes first.  The rows left after each stage are kept
    in ``stage_counts`` beside the cohorts.  Without ``out_root`` both go to a new
    folder in the shared work folder.
    """
    root = out_root or work_folder(spark, "cohorts")
    result = run_job(job)
    calc = "primary__calc" if "primary__calc" in result.cohort.columns else "calc"
    ordered = sort_extreme_first(result.cohort, job.selection, calc_col=calc, position_col=None)
    path, version = write_cohort_versioned(ordered, root, job.name, job.labels.cohort, cfg.RUN_DATE)
    rows = spark.read.schema(result.cohort.schema).parquet(path)
    result.counts(rows).withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root}/stage_counts")
    return rows


def cancel_rate_cohort(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Worst fifth of agents by cancellation rate, labelled for coaching."""
    return publish(spark, ratio_job(spark, base, cfg.CANCEL_RATE), out_root)


def cancel_rate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct agents of the cancellation-rate cohort."""
    return distinct_ids(run_job(ratio_job(spark, base, cfg.CANCEL_RATE)).cohort)


def cancel_rate_facts(spark: SparkSession, base: str) -> DataFrame:
    """All daily facts of the cancellation-rate cohort's agents."""
    return restrict_to_ids(Tables(spark, base).metric_facts, cancel_rate_ids(spark, base))


CALLBACK_FLAG = Selection("percentile", 0.8, "lower_is_good", "worst")


def _callback_comparison(spark: SparkSession, base: str, selection=None) -> Comparison:
    t = Tables(spark, base)
    return Comparison("callback", lambda ids: ratio_metric(t.metric_facts, t.pay_calendar, "callback rate",
                                                           cfg.PRIMARY_CLIENT, S, E, ids), selection)


def cancel_rate_with_callback(spark: SparkSession, base: str) -> DataFrame:
    """The cancellation cohort with each agent's callback rate attached."""
    return run_job(ratio_job(spark, base, cfg.CANCEL_RATE,
                             comparisons=(_callback_comparison(spark, base),))).cohort


def cancel_rate_callback_flagged(spark: SparkSession, base: str) -> DataFrame:
    """... and flagged where the callback rate is in its own worst fifth within the cohort."""
    return run_job(ratio_job(spark, base, cfg.CANCEL_RATE,
                             comparisons=(_callback_comparison(spark, base, CALLBACK_FLAG),))).cohort


def cancel_rate_callback_only(spark: SparkSession, base: str) -> DataFrame:
    """... keeping only the flagged rows."""
    return keep_flagged(cancel_rate_callback_flagged(spark, base), "callback")


def cancel_rate_callback_promoted(spark: SparkSession, base: str) -> DataFrame:
    """... with the callback metric promoted to the main metric columns."""
    return promote_metrics(cancel_rate_callback_flagged(spark, base), "callback", keep_original=True)


def callback_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cohort rows per callback flag value."""
    return cancel_rate_callback_flagged(spark, base).groupBy("callback__is_outlier").agg(
        F.count(F.lit(1)).alias("rows"))


def callback_prefixed(spark: SparkSession, base: str) -> DataFrame:
    """Tenured agents' callback rate with comparison prefixes and a renamed ratio column."""
    pre = prefix_columns(metric_ratio_for_cohort(spark, base), "callback__")
    return rename_columns(pre, {"callback__calc": "callback_rate"})


def cancel_rate_with_example_call(spark: SparkSession, base: str) -> DataFrame:
    """The cancellation cohort with an example call link per agent under ``example_link``."""
    enr = Enrichment("example", lambda ids: rc.longest_call_links_for(spark, base, ids),
                     map_columns={"recording_link": "example_link"})
    return run_job(ratio_job(spark, base, cfg.CANCEL_RATE, enrichments=(enr,))).cohort


def cancel_rate_enriched(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The cancellation cohort whose link is replaced by the longest client-transfer recording."""
    enr = Enrichment("recording", lambda ids: rc.longest_outdial_links_for(spark, base, ids))
    return publish(spark, ratio_job(spark, base, replace(cfg.CANCEL_RATE, name="cancel_rate_enriched"), enrichments=(enr,)), out_root)


def _checklist_comparison(spark: SparkSession, base: str, rollup: DataFrame | None = None) -> Comparison:
    rollup = rollup if rollup is not None else rc.call_rollup(spark, base)
    return Comparison("checklist", lambda ids: ck.checklist_score(rollup, cfg.CLIENT_LETTER, cfg.UNIT_LETTER,
                                                                  with_site=False, ids=ids),
                      cfg.CHECKLIST_FLAG)


def quality_sales_cohort(spark: SparkSession, base: str, out_root: str | None = None,
                         calls: DataFrame | None = None) -> DataFrame:
    """Top sellers who skip the checklist, with the checklist metric promoted."""
    job = ratio_job(spark, base, cfg.QUALITY_SALES, comparisons=(_checklist_comparison(spark, base, calls),),
                    shaping=Shaping(filter_to="checklist", promote="checklist", keep_original=True))
    return publish(spark, job, out_root)


def quality_sales_by_client(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The quality-sales job for every client in one plan, tagged by client.

    The facts are scanned once for all clients, the call rollup is computed
    once, and each client's cohort is ranked and compared within itself.  The
    rows left after each stage are kept in ``stage_counts`` beside the cohorts.
    """
    return _quality_sales_batch(spark, base).write(out_root or work_folder(spark, "cohorts"), cfg.RUN_DATE)


def _quality_sales_batch(spark: SparkSession, base: str) -> BatchResult:
    t = Tables(spark, base)
    jobs = [replace(cfg.QUALITY_SALES, name=client, client=client) for client, _ in cfg.COMPARED_CLIENTS]
    letters = spark.createDataFrame([(c, l, cfg.UNIT_LETTER) for c, l in cfg.COMPARED_CLIENTS],
                                    "job string, __client string, __unit string")
    scores = ck.checklist_score_all(rc.call_rollup(spark, base))
    # One row per job: the small settings table is broadcast to the per-agent scores.
    per_job = scores.join(F.broadcast(letters), (scores["Client_"] == letters["__client"])
                          & (scores["BusinessUnit_"] == letters["__unit"]), "inner").drop("__client", "__unit")
    return compare_batch(run_ratio_batch(t.metric_facts, t.pay_calendar, jobs, S, E), per_job, "checklist",
                         {j.name: cfg.CHECKLIST_FLAG for j in jobs})


def efficient_experience_by_client(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """For every client: agents with long talk time and poor resolution, each with an example recording."""
    return _efficient_experience_batch(spark, base).write(out_root or work_folder(spark, "cohorts"), cfg.RUN_DATE)


def _efficient_experience_batch(spark: SparkSession, base: str) -> BatchResult:
    t = Tables(spark, base)
    return run_full_batch(t.metric_facts, t.pay_calendar, t.call_segments, t.call_tags, cfg.EFFICIENT_EXPERIENCE, "resolve", S, E)


def coaching_assignment(spark: SparkSession, base: str) -> DataFrame:
    """One coaching theme for every agent of each client: the first cohort that holds them, a catcher for all others."""
    t = Tables(spark, base)
    everyone = [replace(cfg.CATCHER, name=client, client=client) for client, _ in cfg.COMPARED_CLIENTS]
    return assign_first_layer({
        "quality": _quality_sales_batch(spark, base).cohorts,
        "experience": _efficient_experience_batch(spark, base).cohorts,
        "catcher": run_ratio_batch(t.metric_facts, t.pay_calendar, everyone, S, E).cohorts})


def transfer_hangup_cohort(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Agents staying longest on the line after client transfers (worst fifth)."""
    job = Job("transfer_hangup", lambda: rc.transfer_duration(spark, base),
              Selection("percentile", 0.8, "lower_is_good", "worst"), denominator_limit=1,
              labels=Labels("41", "Transfer Hang-up", ""))
    return publish(spark, job, out_root)


def override_review_cohort(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Agents overriding device-lock checks on at least 30% of flagged interactions."""
    job = Job("override_review", lambda: rc.override_rate(spark, base),
              Selection("calc", 0.3, "lower_is_good", "worst"), denominator_limit=3,
              labels=Labels("52", "Override Review", ""))
    return publish(spark, job, out_root)


def checklist_cohort(spark: SparkSession, base: str, out_root: str | None = None,
                     calls: DataFrame | None = None) -> DataFrame:
    """Agents with a checklist score of at most 0.5 over at least one opportunity."""
    job = Job("sales_checklist", lambda: rc.checklist_score(spark, base, calls),
              Selection("calc", 0.5, "higher_is_good", "worst"), denominator_limit=10,
              labels=Labels("16", "Sales Checklist", ""))
    return publish(spark, job, out_root)


def callback_from_sql_cohort(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Worst fifth by callback rate for Altiva, with the metric taken from SQL text."""
    job = Job("callback_altiva_sql", lambda: metric_from_template(spark, base),
              Selection("percentile", 0.8, "lower_is_good", "worst"), denominator_limit=1,
              site_exclude=cfg.TRAINING_SITES, labels=Labels("7", "Callback Reduction", ""))
    return publish(spark, job, out_root)


# ------------------------------------------------------------------ batches and weeks

def weekly_batch(spark: SparkSession, base: str, only: str | None = None):
    """The weekly single-metric batch (all jobs, or the one named ``only``) as a ``BatchResult``."""
    t = Tables(spark, base)
    return run_ratio_batch(t.metric_facts, t.pay_calendar, cfg.BATCH_JOBS, S, E, only)


def batch_cohorts(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """All cohorts of the weekly single-metric batch, tagged by job; each is written as a new version."""
    return weekly_batch(spark, base).write(out_root or work_folder(spark, "cohorts"), cfg.RUN_DATE)


def batch_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per batch job: status and rows after each stage."""
    return weekly_batch(spark, base).counts()


def cancel_rate_weeks_written(spark: SparkSession, base: str, out_root: str | None = None,
                              sums_folder: str | None = None) -> DataFrame:
    """The cancellation-rate cohort for every week of the season, each week written as a new version."""
    weeks, root = cancel_rate_by_week(spark, base, sums_folder), out_root or work_folder(spark, "cohorts")
    order = [cfg.CANCEL_RATE.selection.extremeness(), F.col("expert_id"), F.col("site").asc_nulls_first()]
    written = write_groups_versioned(weeks, root, job=cfg.CANCEL_RATE.name, run_date_col="week_end", order=order)
    return read_written(spark, root, written, weeks, run_date_col="week_end")


def cancel_rate_by_week(spark: SparkSession, base: str, sums_folder: str | None = None) -> DataFrame:
    """The cancellation-rate cohort for every week of the season.

    With ``sums_folder`` the daily sums are kept there, and the next run adds up only the days it lacks.
    """
    t = Tables(spark, base)
    facts, calendar = t.metric_facts, t.pay_calendar
    if sums_folder:
        first = cfg.BACKFILL_FIRST_FRIDAY - timedelta(days=14)
        facts, calendar = stored_daily_sums(facts, calendar, sums_folder, first, cfg.BACKFILL_LAST_FRIDAY), None
    out = weekly_cohorts(facts, calendar, cfg.CANCEL_RATE, cfg.BACKFILL_FIRST_FRIDAY,
                         cfg.BACKFILL_LAST_FRIDAY, int(cfg.CANCEL_RATE.labels.cohort))
    return out.select("week_end", *COHORT_COLUMNS)


def cancel_rate_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Per weekly cancellation cohort: the rate before and in the 15 days after, for picked and other agents.

    Agents with less than one call in either window are left out.
    """
    t, job = Tables(spark, base), cfg.CANCEL_RATE
    weeks = fridays(cfg.BACKFILL_FIRST_FRIDAY, cfg.BACKFILL_LAST_FRIDAY)
    facts = exclude_sites(facts_in_window(t.metric_facts, job.metric, job.client, weeks[0] - timedelta(days=14),
                                          weeks[-1] + timedelta(days=15)), job.site_exclude)
    daily = weighted_facts(facts, t.pay_calendar).where(F.col("expert_id").isNotNull()).groupBy("expert_id", "date").agg(
        F.sum(F.col("numerator") * F.col("__w")).alias("num"), F.sum(F.col("denominator") * F.col("__w")).alias("den"))
    near = F.filter(F.array(*map(F.lit, weeks)), lambda week: F.datediff("date", week).between(-14, 15))
    before = F.col("date") <= F.col("week_end")
    agents = daily.withColumn("week_end", F.explode(near)).groupBy("week_end", "expert_id").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0.0)).alias(f"{c}_{name}")
        for name, side in (("before", before), ("after", ~before)) for c in ("num", "den")])
    picked = cancel_rate_by_week(spark, base).select("week_end", "expert_id", F.lit(True).alias("picked")).distinct()
    compared = agents.where((F.col("den_before") >= 1) & (F.col("den_after") >= 1)).join(picked, ["week_end", "expert_id"], "left")
    return compared.groupBy("week_end", F.coalesce("picked", F.lit(False)).alias("picked")).agg(
        F.count(F.lit(1)).alias("agents"),
        ratio(F.sum("num_before"), F.sum("den_before")).alias("calc_before"),
        ratio(F.sum("num_after"), F.sum("den_after")).alias("calc_after"),
        F.count_if(ratio("num_after", "den_after") < ratio("num_before", "den_before")).alias("improved"))


def usual_limits_by_week(spark: SparkSession, base: str) -> DataFrame:
    """How many agents each usual percentile limit would pick per week, client and metric, and the value it stands for."""
    t = Tables(spark, base)
    return weekly_limit_table(t.metric_facts, t.pay_calendar, cfg.USUAL_LIMITS, cfg.BACKFILL_FIRST_FRIDAY, cfg.BACKFILL_LAST_FRIDAY,
                              cfg.MIN_SCORED, cfg.TRAINING_SITES)


def cancel_rate_changed_by_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Agents in a weekly cancellation cohort, or missing from it, only because of repeated or misspelt source rows."""
    t = Tables(spark, base)
    return changed_by_cleaning(t.metric_facts, t.pay_calendar, cfg.CANCEL_RATE, cfg.BACKFILL_FIRST_FRIDAY, cfg.BACKFILL_LAST_FRIDAY)


def _overlap_inputs(spark: SparkSession, base: str):
    cohorts = materialize(weekly_batch(spark, base).cohorts)
    return [(name, cohorts.where(F.col("job") == name)) for name in cfg.OVERLAP_COHORTS]


def overlap_presence(spark: SparkSession, base: str) -> DataFrame:
    """Which of the callback, hold and talk cohorts hold each agent."""
    named = _overlap_inputs(spark, base)
    return presence_matrix(tag_cohorts(named), [n for n, _ in named])


def overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Agents shared by every ordered pair of the three cohorts."""
    named = _overlap_inputs(spark, base)
    return pairwise_long(tag_cohorts(named), [n for n, _ in named])


def overlap_by_week(spark: SparkSession, base: str) -> DataFrame:
    """How often each agent recurs across the weekly cancellation cohorts."""
    weeks = cancel_rate_by_week(spark, base).withColumn("name", F.date_format("week_end", "yyyy-MM-dd"))
    ids = weeks.select("week_end", "name", F.col("expert_id").cast("string").alias("expert_id")) \
        .where(F.col("expert_id").isNotNull()).distinct()
    # Week order equals date order, so the week's day number orders the lists.
    tagged = ids.select(F.unix_date("week_end").alias("pos"), "name", "expert_id")
    return membership_summary(tagged)


def cancel_rate_week_churn(spark: SparkSession, base: str) -> DataFrame:
    """Week by week: cancellation cohort size and agents repeated, new and dropped since the week before.

    Coaching works when agents leave the cohort; agents who repeat week after
    week are the ones to escalate.
    """
    weeks = cancel_rate_by_week(spark, base)
    ids = materialize(weeks.select("week_end", F.col("expert_id").cast("string").alias("expert_id"))
                      .where(F.col("expert_id").isNotNull()).distinct())
    return period_churn(ids, "week_end", 7)


def overlap_report(spark: SparkSession, base: str, out_prefix: str | None = None) -> DataFrame:
    """Membership summary of the three cohorts; all three tables are written under a prefix."""
    results = compare_cohorts(_overlap_inputs(spark, base), checkpoint=True)
    prefix = out_prefix or work_folder(spark, "overlap") + "/overlap"
    write_overlap_tables(results, prefix)
    return results["summary"]


def overlap_files_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the overlap tables and read the pairwise file back."""
    results = compare_cohorts(_overlap_inputs(spark, base), checkpoint=True)
    prefix = work_folder(spark, "overlap") + "/overlap"
    paths = write_overlap_tables(results, prefix)
    names = list(cfg.OVERLAP_COHORTS)
    schema = "cohort string, " + ", ".join(f"{n} long" for n in names)
    return spark.read.csv(paths["pairwise"], header=True, schema=schema)


def cancel_rate_versions(spark: SparkSession, base: str) -> DataFrame:
    """Write the cancellation cohort twice (versions 1 and 2) and read every version back."""
    root = work_folder(spark, "cohorts")
    cohort = materialize(run_job(ratio_job(spark, base, cfg.CANCEL_RATE)).cohort)
    for _ in range(2):
        write_cohort_versioned(cohort, root, "cancel_rate", cfg.CANCEL_RATE.labels.cohort, cfg.RUN_DATE)
    back = read_cohort_versions(spark, root, "cancel_rate")
    return back.select(F.col("version").cast("long").alias("version"), *COHORT_COLUMNS)


def cancel_rate_text_versions(spark: SparkSession, base: str) -> DataFrame:
    """The same as comma-separated text for spreadsheets, with each row's place in its file."""
    root, spec = work_folder(spark, "cohorts"), cfg.CANCEL_RATE
    cohort = materialize(run_job(ratio_job(spark, base, spec)).cohort.select(*COHORT_COLUMNS))
    order = [F.desc("percentile"), "expert_id", F.col("site").asc_nulls_first(), "metric"]
    for _ in range(2):
        write_cohort_versioned(cohort, root, spec.name, spec.labels.cohort, cfg.RUN_DATE, fmt="csv", order=order)
    back = read_cohort_versions(spark, root, spec.name, schema=cohort.schema, fmt="csv")
    return back.select(F.col("version").cast("long").alias("version"), "position", *COHORT_COLUMNS)


def weekly_config_run(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Run every job of the weekly configuration and write each cohort as a new version.

    Returns one row per job: status, rows written, version and path.  A job
    that fails is reported and the others still run.
    """
    root = out_root or work_folder(spark, "weekly")
    calls = materialize(rc.call_rollup(spark, base), "calls")  # two jobs score the same calls
    jobs = [
        ("cancel_rate", cfg.CANCEL_RATE.labels.cohort, lambda: cancel_rate_cohort(spark, base, root)),
        ("cancel_rate_enriched", cfg.CANCEL_RATE.labels.cohort, lambda: cancel_rate_enriched(spark, base, root)),
        ("quality_sales", cfg.QUALITY_SALES.labels.cohort, lambda: quality_sales_cohort(spark, base, root, calls)),
        ("transfer_hangup", "41", lambda: transfer_hangup_cohort(spark, base, root)),
        ("override_review", "52", lambda: override_review_cohort(spark, base, root)),
        ("sales_checklist", "16", lambda: checklist_cohort(spark, base, root, calls)),
        ("callback_altiva_sql", "7", lambda: callback_from_sql_cohort(spark, base, root)),
    ]
    rows = []
    # The batch runs as one plan, materialised once; each job's rows become its own version.
    try:
        batch = weekly_batch(spark, base)
        for w in write_groups_versioned(batch.cohorts, root, job_col="job", run_date=cfg.RUN_DATE):
            rows.append((w.job, "success", spark.read.parquet(w.path).count(), w.version, w.path, None))
        written = {r[0] for r in rows}
        for spec in cfg.BATCH_JOBS:
            if spec.name not in written and spec.name not in batch.failed:
                rows.append((spec.name, "success", 0, 0, None, None))  # an empty cohort writes nothing
        for name, reason in batch.failed.items():
            rows.append((name, "failed", 0, 0, None, reason[:500]))
    except Exception as exc:  # the batch failing as a whole is reported like one job
        rows.append(("batch", "failed", 0, 0, None, f"{type(exc).__name__}: {exc}"[:500]))
    for name, cohort_id, build in jobs:
        try:
            written = build().count()
            folder = cohort_folder(root, name, cohort_id, cfg.RUN_DATE)
            version = max(existing_versions(spark, folder))
            rows.append((name, "success", written, version, f"{folder}/version={version}", None))
        except Exception as exc:  # a failed job is reported, the others still run
            rows.append((name, "failed", 0, 0, None, f"{type(exc).__name__}: {exc}"[:500]))
    return spark.createDataFrame(rows, "job string, status string, rows_out long, version long, "
                                       "path string, error string")
