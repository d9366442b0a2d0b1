"""The weekly coaching configuration the reports run with."""

from __future__ import annotations

import datetime as _dt

from cohortlens.operators.selection import Selection
from cohortlens.plans.jobs import FullJob, Labels, RatioJob
from cohortlens.plans.lookups import RecordingScope

# Reporting window: Friday minus 14 days to Friday, both included.
WINDOW_START = _dt.date(2026, 3, 6)
WINDOW_END = _dt.date(2026, 3, 20)
RUN_DATE = _dt.date(2026, 3, 21)
SEASON_START, SEASON_END = _dt.date(2026, 1, 2), _dt.date(2026, 7, 2)

PRIMARY_CLIENT = "PSS-Vantora"
# Training sites are excluded from every cohort: any site containing 'trn', any case.
TRAINING_SITES = ("trn",)
# Call-side scope of the checklist, transfer, override and recording reports.
CALL_CLIENT = "Vantora"
CALL_UNIT = "Solutions"
CLIENT_LETTER = "V"
UNIT_LETTER = "S"
MIN_RECORDING_SECONDS = 90

CANCEL_RATE = RatioJob(
    name="cancel_rate", metric="cancellation rate", client=PRIMARY_CLIENT,
    selection=Selection("percentile", 0.8, "lower_is_good", "worst"),
    denominator_limit=1, site_exclude=TRAINING_SITES,
    labels=Labels("29", "Cancel Rate Reduction", "https://reports.example.org/cancel"))

# The weekly single-metric batch; the cohort id is the job's position.
BATCH_JOBS = [
    RatioJob("callback", "callback rate", PRIMARY_CLIENT, Selection("percentile", 0.8, "lower_is_good", "worst"),
             1, TRAINING_SITES, labels=Labels("1")),
    RatioJob("hold", "hold time", PRIMARY_CLIENT, Selection("percentile", 0.8, "lower_is_good", "worst"),
             1, TRAINING_SITES, labels=Labels("2")),
    RatioJob("talk", "talk time", "Altiva", Selection("percentile", 0.75, "lower_is_good", "worst"),
             1, TRAINING_SITES, labels=Labels("3")),
    RatioJob("resolve", "resolution rate", "Meridio Care", Selection("percentile", 0.25, "higher_is_good", "worst"),
             1, TRAINING_SITES, labels=Labels("4")),
    RatioJob("sales", "sales per 100", "Kestrel", Selection("calc", 0.2, "higher_is_good", "best"),
             1, TRAINING_SITES, labels=Labels("5")),
]
OVERLAP_COHORTS = ("callback", "hold", "talk")

# Top sellers who skip the checklist.
QUALITY_SALES = RatioJob(
    name="quality_sales", metric="sales per 100", client=PRIMARY_CLIENT,
    selection=Selection("percentile", 0.66, "higher_is_good", "best"),
    denominator_limit=20, site_exclude=TRAINING_SITES, labels=Labels("16", "Quality Sales", ""))
CHECKLIST_FLAG = Selection("calc", 0.6, "higher_is_good", "worst", denominator_limit=1)
# Clients of the compared sales batch and the checklist client letter of each.
COMPARED_CLIENTS = [("PSS-Vantora", "V"), ("Altiva", "A"), ("Meridio Care", "M"), ("Kestrel", "K")]

# Long talk time that doesn't resolve the customer's issue, with a long call as an example.
EFFICIENT_EXPERIENCE = [
    FullJob(RatioJob(client, "talk time", client, Selection("percentile", 0.5, "lower_is_good", "worst"), 10, TRAINING_SITES,
                     labels=Labels("12", "Efficient Experience")),
            "resolution rate", Selection("percentile", 0.5, "higher_is_good", "worst"), RecordingScope(calls_of, CALL_UNIT, 1500))
    for client, calls_of in [("PSS-Vantora", "Vantora"), ("Altiva", "Altiva"), ("Meridio Care", "Meridio"), ("Kestrel", "Kestrel Home")]]
# Everyone with enough calls, for agents whom no other cohort holds.
CATCHER = RatioJob("catcher", "talk time", PRIMARY_CLIENT, Selection("calc", float("-inf"), "higher_is_good", "best", None),
                   10, TRAINING_SITES, labels=QUALITY_SALES.labels)

# Metrics of an agent's scorecard, and the fifth of the client's agents that needs attention in each.
SCORECARD = {metric: Selection("percentile", 0.8, "lower_is_good", "worst")
             for metric in ("talk time", "hold time", "cancellation rate", "callback rate")} | {
    metric: Selection("percentile", 0.2, "higher_is_good", "worst") for metric in ("sales per 100", "resolution rate")}
MIN_SCORED = 10  # calls or seconds below which a ratio says little
USUAL_LIMITS = (25, 50, 66, 75, 80)  # percentile limits of weekly jobs, in percent

# Weekly backfill span: weeks end on each Friday from the first to the last.
BACKFILL_FIRST_FRIDAY = _dt.date(2026, 1, 16)
BACKFILL_LAST_FRIDAY = _dt.date(2026, 7, 3)
