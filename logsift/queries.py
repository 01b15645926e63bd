"""Named jobs over a folder holding the collector's tables.

Each function takes ``(spark, folder)``, reads ``access_log`` (and, where
needed, ``log_files`` and ``web_servers``) from that folder and returns the
job's result as a DataFrame.  Jobs that write files put them in a fresh
folder under the session's checkpoint root (see ``logsift.session``).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import (
    bursts,
    caching,
    deliveries,
    hosts,
    importance,
    outages,
    parse,
    polling,
    profiles,
    reports,
    servers,
    sessions,
    shifts,
    templates,
    visitors,
)
from logsift.plans import batch, corrections, ingest, merge, retention
from logsift.session import list_files, materialize, scratch_dir
from logsift.sources import sinks, tables
from logsift.sources.text import read_logs, with_line_numbers


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_access_log(spark, folder)


def _clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.CLEAN_LOG)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_logs(_lines(spark, folder))


# --- structuring and validation ---------------------------------------------

def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request table of every valid line (repeats kept)."""
    return parse.request_table(_lines(spark, folder))


def strict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the clean archive unchanged, or a ``MalformedLogError`` naming a reason."""
    return parse.require_valid(_clean_lines(spark, folder)).select("file_id", "line_no", "value", "received_at")


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line with the first reason it fails."""
    return parse.quarantine_lines(_lines(spark, folder)).select(*parse.QUARANTINE_COLUMNS)


# --- the core reports and close relatives ------------------------------------

def server_errors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.server_errors(_requests(spark, folder))


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_profile(_requests(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_counts(_requests(spark, folder))


def rolling_errors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_errors(_requests(spark, folder))


def rolling_errors_custom(spark: SparkSession, folder: str, days: int = 7, slide_days: int = 1) -> DataFrame:
    return reports.rolling_errors(_requests(spark, folder), days, slide_days)


def error_requests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_requests(_requests(spark, folder)).select(*parse.REQUEST_COLUMNS)


def server_error_requests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.server_error_requests(_requests(spark, folder)).select(*parse.REQUEST_COLUMNS)


def endpoint_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.endpoint_counts(_requests(spark, folder))


def rolling_errors_text(spark: SparkSession, folder: str) -> DataFrame:
    """Renders the rolling windows, writes them as ordered text and returns the records."""
    windows = reports.rolling_errors(_requests(spark, folder))
    rendered = materialize(spark, reports.render_rolling_errors(windows))
    out = scratch_dir(spark, "rolling-errors-text")
    sinks.write_text(rendered, out, order_by=["window_start"])
    return rendered.select("value")


# --- batch runs that write report folders ------------------------------------

def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The report batch over the clean archive: strict validation, then task1-task3."""
    return batch.run_reports(spark, _clean_lines(spark, folder), scratch_dir(spark, "report-batch"))


def report_batch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The batch on a dirty log: malformed lines go to ``rejects``."""
    return batch.run_reports(
        spark, _lines(spark, folder), scratch_dir(spark, "report-batch-quarantine"), quarantine=True
    )


def overwrite_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Re-runs the quarantine batch over earlier reports, replacing them on request.

    An earlier run (with a lower threshold, so its task2 differs) fills the
    folder first, next to an unrelated folder.  A re-run without the
    overwrite request must fail; the run with it replaces the four outputs.
    """
    lines = _lines(spark, folder)
    out = scratch_dir(spark, "overwrite-reports")
    batch.run_reports(spark, lines, out, quarantine=True, min_count=1)
    sinks.write_json(spark.range(1).withColumnRenamed("id", "kept"), f"{out}/notes")
    try:
        batch.run_reports(spark, lines, out, quarantine=True)
    except FileExistsError:
        pass
    else:
        raise AssertionError("a re-run without overwrite must not replace earlier reports")
    return batch.run_reports(spark, lines, out, quarantine=True, overwrite=True)


def single_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the daily profile as one ordered JSON Lines file and returns its lines."""
    profile = reports.daily_profile(_requests(spark, folder))
    out = scratch_dir(spark, "single-file-export")
    sinks.write_json(profile, out, order_by=["date", "method", "code"], single_file=True)
    data_files = [f for f in list_files(spark, out) if f.startswith("part-")]
    if len(data_files) != 1:
        raise RuntimeError(f"expected one data file, found {len(data_files)}")
    return with_line_numbers(read_logs(spark, f"{out}/{data_files[0]}", with_path=True)).select(
        "line_no", "value"
    )


def monthly_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and the three reports per staged month, in one job."""
    return batch.run_monthly_reports(
        spark, _lines(spark, folder), tables.read_log_files(spark, folder), scratch_dir(spark, "monthly-reports")
    )


# --- traffic profiles ----------------------------------------------------------

def _detailed(spark: SparkSession, folder: str) -> DataFrame:
    return parse.with_details(_requests(spark, folder))


def daily_profile_utc(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_profile_utc(_detailed(spark, folder))


def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_requests(_detailed(spark, folder))


def daily_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_error_rate(_requests(spark, folder))


def status_class_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.status_class_daily(_requests(spark, folder))


def weekly_errors_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekly_errors_tumbling(_requests(spark, folder))


def odd_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.odd_status_codes(_requests(spark, folder))


def irregular_requests_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.irregular_requests_daily(_requests(spark, folder))


def method_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.method_mix_monthly(_requests(spark, folder))


def top_not_found_urls(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_not_found_urls(_requests(spark, folder))


def monthly_server_errors(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.monthly_server_errors(_requests(spark, folder))


def error_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.error_streaks(_requests(spark, folder))


def error_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.error_spike_days(_requests(spark, folder))


def peak_minute_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.peak_minute_daily(_detailed(spark, folder))


# --- hosts, URLs and sizes -------------------------------------------------------

def daily_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.daily_unique_hosts(_detailed(spark, folder))


def top_hosts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.top_hosts_daily(_detailed(spark, folder))


def bytes_by_url(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.bytes_by_url(_detailed(spark, folder))


def approx_distinct_hosts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.approx_distinct_hosts_daily(_detailed(spark, folder))


def approx_distinct_urls_daily(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.approx_distinct_urls_daily(_requests(spark, folder))


def approx_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.approx_bytes_quantiles(_detailed(spark, folder))


def approx_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return hosts.approx_top_urls(_requests(spark, folder))


# --- per-server views ------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_log_files(spark, folder)


def _servers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_web_servers(spark, folder)


def server_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return servers.server_daily_profile(_requests(spark, folder), _files(spark, folder))


def server_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return servers.server_error_rates(_requests(spark, folder), _files(spark, folder), _servers(spark, folder))


def rolling_errors_by_server(spark: SparkSession, folder: str) -> DataFrame:
    return servers.rolling_errors_by_server(_requests(spark, folder), _files(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return servers.late_arrivals(_detailed(spark, folder), _files(spark, folder))


def missing_server_days(spark: SparkSession, folder: str) -> DataFrame:
    return servers.missing_server_days(_requests(spark, folder), _files(spark, folder), _servers(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    checked = parse.with_reason(_lines(spark, folder))
    return servers.rejection_summary(checked, _files(spark, folder), _servers(spark, folder))


# --- deliveries and visits ------------------------------------------------------

def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.dedup_lines(_lines(spark, folder), _files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.redelivered_files(_files(spark, folder), _lines(spark, folder))


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.manifest_reconciliation(_files(spark, folder), _lines(spark, folder))


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.host_sessions(_detailed(spark, folder))


def session_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_daily_summary(_detailed(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of URLs requested directly after each other, every original line once."""
    lines = deliveries.dedup_lines(_lines(spark, folder), _files(spark, folder))
    return sessions.page_transitions(parse.with_details(parse.parse_logs(lines)))


def cache_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What a shared cache would have served of all original lines, by how long it keeps a copy."""
    lines = deliveries.dedup_lines(_lines(spark, folder), _files(spark, folder))
    return caching.cache_savings(parse.with_details(parse.parse_logs(lines)))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """URLs ranked by the visitors' steps that lead to them."""
    return importance.page_importance(page_transitions(spark, folder))


def visits_hit_by_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the archived log that overlapped an outage, with what failed for them."""
    return outages.visits_hit_by_outages(_archived(spark, folder))


def returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of each week of the archived log that came back in a later one, from stored daily sketches."""
    store = scratch_dir(spark, "daily-hosts")
    sinks.write_parquet(visitors.daily_hosts(_archived(spark, folder)), store)
    return visitors.weekly_returns(spark.read.parquet(store))


def polling_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of the archived log that request at a fixed interval."""
    return polling.polling_clients(_archived(spark, folder))


def url_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The page that each URL stands for, without its parameters."""
    return templates.url_templates(_requests(spark, folder))


def error_rate_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the server-error rate of the archived log's failing URLs, and when they began."""
    return shifts.error_rate_shifts(_archived(spark, folder))


def merged_site_log(spark: SparkSession, folder: str) -> DataFrame:
    """All servers' lines in true time order, also written as text by UTC day."""
    out = scratch_dir(spark, "merged-log")
    return merge.merge_site_log(spark, _lines(spark, folder), _files(spark, folder), out).select(*merge.MERGED_COLUMNS)


# --- incremental ingestion and staging ----------------------------------------------

def incremental_file_ingest(spark: SparkSession, folder: str, batch_files: int = 8) -> DataFrame:
    """Ingests all deliveries in batches, stopping after two batches and resuming."""
    store = scratch_dir(spark, "ingest")
    lines, files = _lines(spark, folder), _files(spark, folder)
    ingest.ingest_files(spark, lines, files, store, batch_files, max_batches=2)
    ingest.ingest_files(spark, lines, files, store, batch_files)
    return ingest.ingested_requests(spark, store)


def merge_daily_counts(spark: SparkSession, folder: str, batch_files: int = 8) -> DataFrame:
    """Merges every delivery batch into a stored daily count table, with a stop and resume."""
    store = scratch_dir(spark, "daily-counts")
    lines, files = _lines(spark, folder), _files(spark, folder)
    ingest.merge_daily_counts(spark, lines, files, store, batch_files, max_batches=2)
    ingest.merge_daily_counts(spark, lines, files, store, batch_files)
    return ingest.latest_counts(spark, store)


# --- published and quarantined lines --------------------------------------------------

def month_close_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Published monthly counts that late log files changed."""
    store = scratch_dir(spark, "published-counts")
    return corrections.month_close_corrections(spark, _lines(spark, folder), _files(spark, folder), store)


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines read again, with those that only carry a referrer and agent recovered."""
    table = scratch_dir(spark, "recovered-requests")
    corrections.reprocess_quarantine(spark, _lines(spark, folder), table)
    return corrections.reprocess_quarantine(spark, _lines(spark, folder), table)


def retire_old_lines(spark: SparkSession, folder: str, keep_days: int = 30) -> DataFrame:
    """Stores the log, replaces its old lines by counts and returns these."""
    store = scratch_dir(spark, "retained-log")
    retention.store_lines(_lines(spark, folder), store, 0)
    return retention.retire_old_lines(spark, store, keep_days)


def publishable_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with pseudonyms for hosts, under the key in LOG_PSEUDONYM_KEY or else a new one."""
    key = os.environ.get("LOG_PSEUDONYM_KEY") or secrets.token_hex(32)
    return corrections.publish_log(_lines(spark, folder), scratch_dir(spark, "publishable-log"), key)


# --- learned views -------------------------------------------------------------------


def _archived(spark: SparkSession, folder: str) -> DataFrame:
    return parse.with_details(parse.parse_logs(_clean_lines(spark, folder)))


def error_burst_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """URLs of the archived log grouped by the hours in which they fail together."""
    return bursts.error_burst_clusters(_archived(spark, folder))
