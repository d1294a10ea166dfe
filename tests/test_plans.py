"""Physical plans: header-only jobs never read samples; no job plans a cartesian product."""

import contextlib
import io
import re

import pytest

from tremora.plans import catalog

HEADER_ONLY = ["expected_days", "daily_availability", "provider_availability",
               "check_sampling_rates", "plan_backfill", "backfill_by_reason", "fetch_manifest",
               "status_probes", "overlap_seconds", "monthly_availability", "array_outage_days",
               "rate_conflicts", "late_segments", "delivery_latency", "approx_distinct_streams",
               "archive_paths", "job_progress", "apply_budget", "prioritize_backfill"]
LAZY = HEADER_ONLY + ["merge_segments", "contiguous_runs", "list_gaps", "slice_days",
                      "drop_short_days", "select_waveforms", "extract_windows", "select_codes",
                      "request_outcomes", "search_lines", "job_states", "detections_daily",
                      "bulletin_summary", "instrument_history", "channel_epoch_overlaps",
                      "validate_reports", "select_stations", "select_responses"]


# ranking all rows stores them on the way, which would hide the scans
ARGUMENTS = {"prioritize_backfill": {"k": 100}}


def _job(name, *args):
    return getattr(catalog, name)(*args, **ARGUMENTS.get(name, {}))


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", HEADER_ONLY)
def test_header_jobs_never_read_samples(spark, sf001, name):
    schemas = re.findall(r"ReadSchema: (struct<.*>)", _plan(_job(name, spark, sf001)))
    assert schemas and all("samples:array" not in s for s in schemas)


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_products(spark, sf001, name):
    plan = _plan(_job(name, spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["extract_windows", "select_waveforms"])
def test_windows_pass_on_whole_segments_uncut(spark, sf001, name):
    assert re.search(r"THEN samples#\d+ ELSE slice\(samples", _plan(_job(name, spark, sf001)))
