"""Multi-stage runs: stage ordering and stopping at the first failure."""

import os
import tempfile

from mfpulse.plans import runs
from mfpulse.plans.context import FundData


def test_full_refresh_stops_at_failed_load(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "run")
    stages = [(r.stage, r.status) for r in runs.full_refresh_run(spark, sf001, out).collect()]
    assert stages == [("source_profile", "ok"), ("clean_and_load", "failed"), ("analytics", "skipped"),
                      ("performance", "skipped"), ("dashboard", "skipped")]
    # A failed load publishes nothing: no commit record exists.
    assert not os.path.exists(os.path.join(out, "clean_and_load", "commits"))


def test_analytics_reports_share_their_cleaned_inputs(spark, sf001):
    reports = runs.analytics_reports(FundData(spark, sf001))
    read = [file for df in reports.values() for file in df.inputFiles()]
    assert read and not [f for f in read if "investor_transactions" in f or "nav_history" in f]
