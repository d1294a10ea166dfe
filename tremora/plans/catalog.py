"""Runnable jobs over a folder of archive tables.

Each function takes a session and the folder holding the tables (one
Parquet file per table, see ``tremora.tables``) and returns the job's
result as a lazy DataFrame.  Defaults are the standard operating values:
January 2024, a 300 s refetch threshold and a 0.01 Hz rate tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import timeranges
from tremora.functions.timeutil import to_timestamp
from tremora.operators import (association, coverage, deliveries, epochs, jobs, logs, quality, rates,
                               segments, selection)
from tremora.operators import sequences, signals, spectra
from tremora.plans import backfill, quota, scheduler, sync
from tremora.session import fresh_dir
from tremora.sources import archive, inventory, miniseed, reports, segment_days
from tremora.tables import load


def expected_days(spark: SparkSession, root: str) -> DataFrame:
    """Every channel-day of January 2024 the inventory says should exist."""
    return epochs.expected_channel_days(load(spark, root, "channel_epochs"))


def daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of each channel-day covered by stored segments."""
    return coverage.daily_availability(load(spark, root, "waveform_segments"))


def provider_availability(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of data the provider reports holding per station, channel and day."""
    return coverage.provider_availability(load(spark, root, "channel_status"),
                                          expected_days(spark, root))


def check_sampling_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stored versus nominal rate per channel-day: ok, repair or refetch."""
    return rates.check_sampling_rates(load(spark, root, "waveform_segments"),
                                      expected_days(spark, root))


def backfill_plan(spark: SparkSession, root: str, threshold_s: float | None = 300.0,
                  rate_check: bool = True) -> DataFrame:
    """The backfill decision for every expected channel-day of January 2024."""
    segments = load(spark, root, "waveform_segments")
    status = load(spark, root, "channel_status")
    expected = expected_days(spark, root)
    check = rates.check_sampling_rates(segments, expected) if rate_check else None
    return backfill.plan_backfill(expected, coverage.daily_availability(segments), status,
                                  coverage.provider_availability(status, expected), check,
                                  threshold_s)


def plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Which channel-days must be fetched again, and why."""
    return backfill_plan(spark, root).drop("rate")


def backfill_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the backfill plan per day and reason."""
    return backfill.backfill_by_reason(backfill_plan(spark, root))


# --- waveform segments -----------------------------------------------------------

MERGE_CUTOFF = "2024-01-16T00:00:00+00:00"


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "waveform_segments")


def harmonize_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates rounded where a stream carries several, with a conflict flag."""
    return rates.harmonize_rates(_segments(spark, root)).select(
        "segment_id", "network", "station", "location", "channel", "sampling_rate", "conflict")


def rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stream-days whose segments carry more than one rate."""
    return rates.rate_conflicts(_segments(spark, root))


def merge_segments(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps and duplicates resolved per stream and rate."""
    return segments.merge_segments(_segments(spark, root))


def contiguous_runs(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free runs of the merged segments."""
    return segments.contiguous_runs(segments.merge_segments(_segments(spark, root)))


def detect_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals in the gap-free runs, found where energy rises above its long-term level."""
    return signals.detect_signals(segments.merge_segments(_segments(spark, root)))


def repair_sampling_rates(spark: SparkSession, root: str) -> DataFrame:
    """Store all segments by day, then repair the channel-days whose rates are slightly off."""
    seg, target = load(spark, root, "waveform_segments"), fresh_dir(spark, "segment-days")
    segment_days.write_segment_days(seg, target)
    return segment_days.repair_sampling_rates(spark, target, seg, epochs.expected_channel_days(load(spark, root, "channel_epochs")))


def calibrate_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """The archive in physical units, by the gains in the fetched station documents."""
    docs = load(spark, root, "inventory_docs")
    return signals.calibrate_waveforms(archive_rows(spark, root), inventory.load_station_inventory(docs), inventory.responses(docs))


def list_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive gap-free runs."""
    runs = segments.contiguous_runs(segments.merge_segments(_segments(spark, root)))
    return segments.list_gaps(runs)


def slice_days(spark: SparkSession, root: str) -> DataFrame:
    """Disjoint UTC-day pieces of every segment."""
    return segments.slice_days(_segments(spark, root))


def drop_short_days(spark: SparkSession, root: str) -> DataFrame:
    """Day pieces of channel-days spanning at least an hour."""
    rows = segments.dedupe_copies(_segments(spark, root))
    pieces = segments.day_pieces(rows, None, keep=["segment_id", "network", "station",
                                                   "location", "channel", "sampling_rate"])
    return segments.drop_short_days(pieces).select(
        "segment_id", "network", "station", "location", "channel", "day", "start_ts", "npts")


def select_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Samples of every stream cut to January 2024 with a 30 s buffer on both sides."""
    return segments.select_waveforms(_segments(spark, root), "*", "*",
                                     "2024-01-01T00:00:00+00:00", "2024-02-01T00:00:00+00:00",
                                     buffer_s=30.0)


def overlap_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of each channel-day covered more than once."""
    return coverage.overlap_seconds(_segments(spark, root))


def archive_paths(spark: SparkSession, root: str) -> DataFrame:
    """Archive file path of every channel-day."""
    return deliveries.archive_paths(_segments(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Segments delivered more than once with identical content."""
    return deliveries.duplicate_deliveries(_segments(spark, root))


def late_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments received more than a day after their data ended."""
    return deliveries.late_segments(_segments(spark, root))


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay from data end to receipt per station and day, with the late share."""
    return deliveries.delivery_latency(_segments(spark, root))


def approx_distinct_streams(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct streams and stations delivering data per day."""
    return deliveries.approx_distinct_streams(_segments(spark, root))


# --- archive ---------------------------------------------------------------------------

def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """The archive of all delivered segments, computed without writing."""
    return archive.build_archive(_segments(spark, root))


def overwrite_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the archive of all delivered segments into a fresh folder and read it back."""
    return archive.overwrite_archive(_segments(spark, root), fresh_dir(spark, "archive"))


def merge_into_archive(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Archive rows received before the cutoff, then merge the later ones into it."""
    seg = _segments(spark, root)
    target = fresh_dir(spark, "archive")
    archive.overwrite_archive(seg.where(F.col("received_ts") < F.lit(to_timestamp(cutoff))),
                              target)
    return archive.merge_into_archive(
        seg.where(F.col("received_ts") >= F.lit(to_timestamp(cutoff))), target)


def archive_data_types(spark: SparkSession, root: str) -> DataFrame:
    """Archive the rows of every data type side by side, one type after the other."""
    seg, target = _segments(spark, root), fresh_dir(spark, "archive")
    for row in seg.select("data_type").distinct().orderBy("data_type").collect():  # a handful of one-letter codes
        archive.overwrite_archive(seg, target, row.data_type)
    return archive.read_runs(spark, target)


def changed_days(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Channel-days received after the cutoff labelled against the archive before it."""
    seg = _segments(spark, root)
    t = F.lit(to_timestamp(cutoff))
    stored = archive.build_archive(seg.where(F.col("received_ts") < t))
    incoming = archive.build_archive(seg.where(F.col("received_ts") >= t))
    return archive.changed_days(incoming, stored)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of every stream for 8-21 January, reading only those day folders."""
    target = fresh_dir(spark, "archive")
    archive.overwrite_archive(_segments(spark, root), target)
    return archive.read_archive(spark, target, "*", "*", "2024-01-08", "2024-01-21")


def channel_status(spark: SparkSession, root: str) -> DataFrame:
    """Daily status computed from the archive's own samples."""
    return quality.channel_status(archive.archive_pieces(_segments(spark, root)), load(spark, root, "channel_epochs"))


def status_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days where provider and archive sample counts differ."""
    computed = quality.channel_status(archive.archive_pieces(_segments(spark, root)),
                                      load(spark, root, "channel_epochs"))
    return quality.status_discrepancies(load(spark, root, "channel_status"), computed)


# --- availability rollups --------------------------------------------------------------

def monthly_availability(spark: SparkSession, root: str) -> DataFrame:
    """Share of expected time the archive covers per channel and month."""
    return coverage.monthly_availability(expected_days(spark, root),
                                         daily_availability(spark, root))


def array_outage_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which no element of an array holds data for a channel."""
    return coverage.array_outage_days(expected_days(spark, root), daily_availability(spark, root))


def availability_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of daily covered fraction per channel code."""
    return coverage.availability_quantiles(expected_days(spark, root),
                                           daily_availability(spark, root))


# --- selections --------------------------------------------------------------------------

REQUEST_NOW = "2024-01-15T00:00:00+00:00"


def select_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stream keys matching each ad hoc request's station and channel patterns."""
    return selection.select_codes(load(spark, root, "fetch_requests"), _segments(spark, root))


def resolve_time_ranges(spark: SparkSession, root: str, now=REQUEST_NOW) -> DataFrame:
    """Each ad hoc request's concrete time range, or why it has none."""
    return timeranges.resolve_time_ranges(load(spark, root, "fetch_requests"), now)


def extract_windows(spark: SparkSession, root: str, now=REQUEST_NOW) -> DataFrame:
    """Waveform windows cut for every ad hoc request."""
    return selection.extract_windows(_segments(spark, root), load(spark, root, "fetch_requests"),
                                     now)


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    """Epochs of every channel that cover the whole of January 2024."""
    return epochs.select_channels(load(spark, root, "channel_epochs"), "*", "*",
                                  "2024-01-01", "2024-01-31")


def select_status(spark: SparkSession, root: str) -> DataFrame:
    """Provider status rows of every station and channel for January."""
    return selection.select_status(load(spark, root, "channel_status"), "*", "*",
                                   "2024-01-01", "2024-01-31")


def select_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Automatic detections at every beam site during January."""
    return selection.select_arrivals(load(spark, root, "arrival_detections"), "Automatic", "*",
                                     "2024-01-01", "2024-02-01")


def select_events(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed-bulletin origins of January between 60 S and 60 N, magnitude 2 to 7."""
    return selection.select_events(load(spark, root, "bulletin_origins"), "reb", "2024-01-01",
                                   "2024-02-01", latitude=(-60.0, 60.0), magnitude=(2.0, 7.0))


def apparent_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Apparent velocity of every detection."""
    return selection.apparent_velocity(load(spark, root, "arrival_detections"))


def detections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Detections per station, day, kind and phase."""
    return selection.detections_daily(load(spark, root, "arrival_detections"))


def bulletin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events per bulletin, day and magnitude bin, with revision counts."""
    return selection.bulletin_summary(load(spark, root, "bulletin_origins"))


def match_event_detections(spark: SparkSession, root: str) -> DataFrame:
    """Infrasound detections that each bulletin event can explain."""
    return association.match_event_detections(load(spark, root, "bulletin_origins"),
                                              load(spark, root, "arrival_detections"),
                                              load(spark, root, "channel_epochs"))


def event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Aftershocks and repeated blasts of each bulletin as sequences, each event beside its main one."""
    return sequences.event_sequences(load(spark, root, "bulletin_origins"))


def noise_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Daily noise spectrum of every archived channel."""
    return spectra.noise_spectra(overwrite_archive(spark, root))


# --- inventory --------------------------------------------------------------------------

def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations and channels per network."""
    return epochs.inventory_summary(load(spark, root, "channel_epochs"))


def instrument_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered instrument changes of each channel."""
    return epochs.instrument_history(load(spark, root, "channel_epochs"))


def channel_epoch_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of epochs of one channel whose validity overlaps."""
    return epochs.channel_epoch_overlaps(load(spark, root, "channel_epochs"))


# --- backfill outputs ----------------------------------------------------------------

def fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One fetch request per day with anything to fetch."""
    return backfill.fetch_manifest(backfill_plan(spark, root))


def status_probes(spark: SparkSession, root: str) -> DataFrame:
    """Status reports worth requesting: partly covered days per array prefix."""
    return backfill.status_probes(backfill_plan(spark, root))


def render_requests(spark: SparkSession, root: str, product: str = "waveform") -> DataFrame:
    """Request text for every manifest day (waveforms) or probe (status)."""
    plan = backfill_plan(spark, root)
    rows = backfill.fetch_manifest(plan) if product == "waveform" else backfill.status_probes(plan)
    return backfill.render_requests(rows, product)


# --- transcripts and jobs ------------------------------------------------------------

def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request transcript."""
    return logs.request_outcomes(load(spark, root, "transcript_lines"))


def search_lines(spark: SparkSession, root: str) -> DataFrame:
    """Byte counts reported in every transcript: the text after 'Retrieved'."""
    return logs.search_lines(load(spark, root, "transcript_lines"), "Retrieved", split=True)


def request_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each error text occurs across transcripts, by outcome."""
    return logs.request_error_counts(request_outcomes(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job: bytes, quota flag, run status and resume day from its transcripts."""
    return jobs.run_summary(request_outcomes(spark, root))


def bytes_retrieved_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bytes retrieved per user and day against their byte limits."""
    return jobs.bytes_retrieved_daily(request_outcomes(spark, root),
                                      load(spark, root, "fetch_jobs"))


def job_states(spark: SparkSession, root: str) -> DataFrame:
    """Current state and flags of every job."""
    return jobs.job_states(load(spark, root, "fetch_jobs"), load(spark, root, "job_status_log"))


def job_progress(spark: SparkSession, root: str) -> DataFrame:
    """How much of each job's channel-days the archive already holds completely."""
    return jobs.job_progress(load(spark, root, "fetch_jobs"), backfill_plan(spark, root))


def _day_bytes(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_day_bytes(load(spark, root, "fetch_jobs"), backfill_plan(spark, root))


def apply_budget(spark: SparkSession, root: str) -> DataFrame:
    """Which days of each job run within its byte limit."""
    return jobs.apply_budget(_day_bytes(spark, root), load(spark, root, "fetch_jobs"))


def backfill_run_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The run on which each outstanding day of a budgeted job gets fetched."""
    return jobs.backfill_run_schedule(_day_bytes(spark, root), load(spark, root, "fetch_jobs"))


def prioritize_backfill(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Outstanding channel-days of scheduled jobs in fetch order, optionally the first ``k``."""
    return jobs.prioritize_backfill(load(spark, root, "fetch_jobs"),
                                    load(spark, root, "job_status_log"),
                                    backfill_plan(spark, root), k)


# --- delivered reports and station XML ----------------------------------------------

def _write_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write a job's table under a fresh folder of the checkpoint root and read it back."""
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def _load_reports(spark: SparkSession, root: str, loader, name: str, product: str) -> DataFrame:
    """Write the parsed table, and beside it which files of the same product were rejected."""
    lines = load(spark, root, "report_files")
    manifest = load(spark, root, "report_manifest").where(reports.report_type(F.col("product")) == product)
    _write_table(reports.rejected_reports(lines, manifest), spark, f"{name}-rejected")
    return _write_table(loader(lines, manifest), spark, name)


def load_channel_reports(spark: SparkSession, root: str) -> DataFrame:
    """Channel epochs parsed from valid delivered channel reports, written as a table."""
    return _load_reports(spark, root, reports.load_channel_reports, "channels", "CHANNEL")


def load_status_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily status rows parsed from valid delivered status reports, written as a table."""
    return _load_reports(spark, root, reports.load_status_reports, "status", "CHAN_STATUS")


def load_arrival_reports(spark: SparkSession, root: str) -> DataFrame:
    """Detections parsed from valid delivered arrival lists, written as a table."""
    return _load_reports(spark, root, reports.load_arrival_reports, "arrivals", "ARRIVAL")


def validate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Whether each delivered report file answers the request it was delivered for."""
    return reports.validate_reports(load(spark, root, "report_files"),
                                    load(spark, root, "report_manifest"))


def load_station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned station-stream epochs from the fetched station XML, written as a table."""
    return _write_table(inventory.load_station_inventory(load(spark, root, "inventory_docs")),
                        spark, "station_epochs")


def clean_station_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Clean every fetched document, write the cleaned documents, return the counts."""
    cleaned = _write_table(inventory.clean_station_metadata(load(spark, root, "inventory_docs")),
                           spark, "inventory_clean")
    return cleaned.select("doc_id", "streams_kept", "streams_dropped", "fap_removed",
                          "sensors_unlinked")


def select_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stream epochs of every station overlapping January 2024."""
    epochs_ = inventory.load_station_inventory(load(spark, root, "inventory_docs"))
    return inventory.select_stations(epochs_, "*", "*", "2024-01-01",
                                     "2024-02-01").select(
        "doc_id", "network", "station", "location", "channel", "sampling_rate", "sensor_id",
        "response_id", "start_ts", "end_ts")


def select_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses in force for every stream during January 2024."""
    return inventory.select_responses(load(spark, root, "inventory_docs"), "*", "*",
                                      "2024-01-01", "2024-02-01")


# --- sync --------------------------------------------------------------------------------

def sync_archive(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    """Archive rows received before the cutoff, then sync all of January from every row."""
    seg = _segments(spark, root)
    target = fresh_dir(spark, "archive")
    archive.overwrite_archive(seg.where(F.col("received_ts") < F.lit(to_timestamp(cutoff))),
                              target)
    return sync.sync_archive(seg, target, load(spark, root, "channel_epochs"),
                             load(spark, root, "channel_status"), "*", "*", "2024-01-01",
                             "2024-01-31")


def maintain_archive(spark: SparkSession, root: str, first_cutoff="2024-01-10", last_cutoff="2024-01-20") -> DataFrame:
    """An archive through a whole cycle, split by when rows were received.

    Rows received before the first cutoff are stored.  Missing days are fetched from
    all rows received before the last one.  The rest is merged.
    """
    seg, received = _segments(spark, root), F.col("received_ts")
    first, last = (F.lit(to_timestamp(cutoff)) for cutoff in (first_cutoff, last_cutoff))
    return sync.maintain_archive(
        seg.where(received < first), seg.where(received < last), seg.where(received >= last), fresh_dir(spark, "archive"),
        load(spark, root, "channel_epochs"), load(spark, root, "channel_status"), "2024-01-01", "2024-01-31")


RUN_TS = "2024-02-01T00:00:00+00:00"


QUOTA_BYTES = 1_000_000_000


def quota_run(spark: SparkSession, root: str) -> DataFrame:
    """What all scheduled jobs would fetch if they shared one byte quota."""
    scheduled = scheduler.scheduled_jobs(load(spark, root, "fetch_jobs"), load(spark, root, "job_status_log"))
    return quota.quota_run(scheduled, backfill_plan(spark, root), QUOTA_BYTES)


def compact_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that ask for exactly what the backfill plan wants."""
    return backfill.compact_requests(backfill_plan(spark, root))


def run_scheduled_jobs(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF,
                       run_ts=RUN_TS) -> DataFrame:
    """One daily scheduler run over the archive of rows received before the cutoff."""
    seg = _segments(spark, root)
    target = fresh_dir(spark, "archive")
    archive.overwrite_archive(seg.where(F.col("received_ts") < F.lit(to_timestamp(cutoff))),
                              target)
    return scheduler.run_scheduled_jobs(
        load(spark, root, "fetch_jobs"), load(spark, root, "job_status_log"), seg, target,
        load(spark, root, "channel_epochs"), load(spark, root, "channel_status"), run_ts,
        f"{target}-events")


# --- miniSEED files ----------------------------------------------------------------------

def export_day_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every archived channel-day as a miniSEED day file; return the manifest."""
    target = fresh_dir(spark, "sds")
    return miniseed.export_day_files(archive_rows(spark, root), target).checkpoint()


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every report request, for products without a parser."""
    return reports.request_lines(load(spark, root, "report_files"), load(spark, root, "report_manifest"))
