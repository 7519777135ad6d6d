"""Entry points that read the stored tables below ``tables_dir`` and return a job's result.

Each function takes (spark, tables_dir) and returns a DataFrame without running it, so callers
choose the action (write, collect, count) and Spark plans the whole job at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrelay.operators.acks import acks_owed
from feedrelay.operators.history import HISTORY, HISTORY_COLUMNS
from feedrelay.plans import acks as AK
from feedrelay.plans import api_docs as AD
from feedrelay.plans import confirmations as CF
from feedrelay.plans import ledger as LG
from feedrelay.plans import polls as PL
from feedrelay.plans import portal as PO
from feedrelay.plans import records as RR
from feedrelay.plans import relay as RL
from feedrelay.plans import settings as ST
from feedrelay.session import new_work_path
from feedrelay.sources.tables import read_table
from feedrelay.streaming.incremental import merge_record_history
from feedrelay.streaming.versioned import read_current


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Polls
def poll_outcomes(spark, tables_dir): return PL.poll_outcomes(_t(spark, tables_dir, "feed_polls"))
def publication_items(spark, tables_dir): return PL.publication_items(_t(spark, tables_dir, "feed_polls"))
def distribution_items(spark, tables_dir): return PL.distribution_items(_t(spark, tables_dir, "feed_polls"))
def feed_union(spark, tables_dir): return PL.feed_union(_t(spark, tables_dir, "feed_polls"))
def document_payloads(spark, tables_dir): return PL.document_payloads(_t(spark, tables_dir, "feed_polls"))
def poll_item_counts(spark, tables_dir): return PL.poll_item_counts(_t(spark, tables_dir, "feed_polls"))
def envelope_shape_counts(spark, tables_dir): return PL.envelope_shape_counts(_t(spark, tables_dir, "feed_polls"))
def poll_landing(spark, tables_dir): return PL.poll_landing(_t(spark, tables_dir, "feed_polls"))
def poll_body_sizes(spark, tables_dir): return PL.poll_body_sizes(_t(spark, tables_dir, "feed_polls"))
def unauthorized_streaks(spark, tables_dir): return PL.unauthorized_streaks(_t(spark, tables_dir, "feed_polls"))
def poll_gaps(spark, tables_dir): return PL.poll_gaps(_t(spark, tables_dir, "feed_polls"))
def late_polls(spark, tables_dir): return PL.late_polls(_t(spark, tables_dir, "feed_polls"))


def account_poll_health(spark, tables_dir):
    return PL.account_poll_health(_t(spark, tables_dir, "feed_polls"), _t(spark, tables_dir, "feed_accounts"))


# Ledger
def delivery_failures(spark, tables_dir): return LG.delivery_failures(_t(spark, tables_dir, "deliveries"))
def ack_batches(spark, tables_dir): return LG.ack_batches(_t(spark, tables_dir, "deliveries"))
def ack_cases(spark, tables_dir): return LG.ack_cases(_t(spark, tables_dir, "deliveries"))
def ack_dispatch(spark, tables_dir): return LG.ack_dispatch(_t(spark, tables_dir, "deliveries"))
def latest_failure(spark, tables_dir): return LG.latest_failure(_t(spark, tables_dir, "deliveries"))
def ledger_merge_upsert(spark, tables_dir): return LG.ledger_merge_upsert(_t(spark, tables_dir, "deliveries"))
def delivery_status_current(spark, tables_dir): return LG.delivery_status_current(_t(spark, tables_dir, "deliveries"))
def duplicate_deliveries(spark, tables_dir): return LG.duplicate_deliveries(_t(spark, tables_dir, "deliveries"))
def retry_attempt_counts(spark, tables_dir): return LG.retry_attempt_counts(_t(spark, tables_dir, "deliveries"))
def failure_messages_top(spark, tables_dir): return LG.failure_messages_top(_t(spark, tables_dir, "deliveries"))
def delivery_success_rate_daily(spark, tables_dir): return LG.delivery_success_rate_daily(_t(spark, tables_dir, "deliveries"))
def failure_rate_by_folder(spark, tables_dir): return LG.failure_rate_by_folder(_t(spark, tables_dir, "deliveries"))
def delivery_latency_quantiles(spark, tables_dir): return LG.delivery_latency_quantiles(_t(spark, tables_dir, "deliveries"))
def ack_coverage(spark, tables_dir): return LG.ack_coverage(_t(spark, tables_dir, "deliveries"))


def error_body_messages(spark, tables_dir):
    return LG.error_body_messages(_t(spark, tables_dir, "deliveries"), _t(spark, tables_dir, "feed_polls"))


# Relay plans (records against the ledger)
def _pd(spark, tables_dir):
    return _t(spark, tables_dir, "feed_polls"), _t(spark, tables_dir, "deliveries")


def feed_relay_run(spark, tables_dir): return RL.send_plan(*_pd(spark, tables_dir))
def pending_items(spark, tables_dir): return RL.pending_items(*_pd(spark, tables_dir))
def delivery_retry_run(spark, tables_dir): return RL.delivery_retry_run(*_pd(spark, tables_dir))
def relay_resume_after_stop(spark, tables_dir): return RL.relay_resume_after_stop(*_pd(spark, tables_dir))
def ledger_orphans(spark, tables_dir): return RL.ledger_orphans(*_pd(spark, tables_dir))
def stale_pending(spark, tables_dir): return RL.stale_pending(*_pd(spark, tables_dir))
def time_to_delivery(spark, tables_dir): return RL.time_to_delivery(*_pd(spark, tables_dir))
def feed_day_reconciliation(spark, tables_dir): return RL.feed_day_reconciliation(*_pd(spark, tables_dir))
def top_folders(spark, tables_dir): return RR.top_folders(*_pd(spark, tables_dir))


# Records
def record_dedup(spark, tables_dir): return RR.record_dedup(_t(spark, tables_dir, "feed_polls"))
def changed_records(spark, tables_dir): return RR.changed_records(_t(spark, tables_dir, "feed_polls"))
def record_latest_version(spark, tables_dir): return RR.record_latest_version(_t(spark, tables_dir, "feed_polls"))
def record_history(spark, tables_dir):
    """The history is written as a table, which polls that land later are merged into."""
    path = new_work_path(spark, "record-history")
    merge_record_history(spark, _t(spark, tables_dir, "feed_polls"), path, 0)
    return read_current(spark, path, HISTORY).select(*HISTORY_COLUMNS)


def case_timeline(spark, tables_dir): return RR.case_timeline(*_pd(spark, tables_dir))
def case_index(spark, tables_dir): return RR.case_index(_t(spark, tables_dir, "feed_polls"))
def records_per_case_top(spark, tables_dir): return RR.records_per_case_top(_t(spark, tables_dir, "feed_polls"))
def record_date_parse(spark, tables_dir): return RR.record_date_parse(_t(spark, tables_dir, "feed_polls"))
def case_number_normalize(spark, tables_dir): return RR.case_number_normalize(_t(spark, tables_dir, "feed_polls"))
def record_text_search(spark, tables_dir): return RR.record_text_search(_t(spark, tables_dir, "feed_polls"))
def record_field_profile(spark, tables_dir): return RR.record_field_profile(_t(spark, tables_dir, "feed_polls"))
def record_schema_drift(spark, tables_dir): return RR.record_schema_drift(_t(spark, tables_dir, "feed_polls"))
def feed_volume_hourly(spark, tables_dir): return RR.feed_volume_hourly(_t(spark, tables_dir, "feed_polls"))
def approx_distinct_cases_daily(spark, tables_dir): return RR.approx_distinct_cases_daily(_t(spark, tables_dir, "feed_polls"))
def distribution_parties(spark, tables_dir): return RR.distribution_parties(_t(spark, tables_dir, "feed_polls"))
def claim_value_by_court(spark, tables_dir): return RR.claim_value_by_court(_t(spark, tables_dir, "feed_polls"))
def court_kind_volume(spark, tables_dir): return RR.court_kind_volume(_t(spark, tables_dir, "feed_polls"))
def record_validation_quarantine(spark, tables_dir): return RR.record_validation_quarantine(_t(spark, tables_dir, "feed_polls"))


# Portal
def response_archive(spark, tables_dir): return PO.response_archive(_t(spark, tables_dir, "reply_archive"))
def postback_outcomes(spark, tables_dir): return PO.postback_outcomes(_t(spark, tables_dir, "reply_archive"))
def portal_reply_audit(spark, tables_dir): return PO.portal_reply_audit(_t(spark, tables_dir, "reply_archive"))
def redirect_target_counts(spark, tables_dir): return PO.redirect_target_counts(_t(spark, tables_dir, "reply_archive"))
def server_error_ids(spark, tables_dir): return PO.server_error_ids(_t(spark, tables_dir, "reply_archive"))
def archive_versions(spark, tables_dir): return PO.archive_versions(_t(spark, tables_dir, "reply_archive"))
def portal_run_trace(spark, tables_dir): return PO.portal_run_trace(_t(spark, tables_dir, "login_pages"), _t(spark, tables_dir, "reply_archive"))
def hidden_fields(spark, tables_dir): return PO.hidden_fields(_t(spark, tables_dir, "login_pages"))
def login_form_state_latest(spark, tables_dir): return PO.login_form_state_latest(_t(spark, tables_dir, "login_pages"))


# API descriptions
def json_key_search(spark, tables_dir): return AD.json_key_search(_t(spark, tables_dir, "api_docs"))
def api_description_search(spark, tables_dir): return AD.api_description_search(_t(spark, tables_dir, "api_docs"))
def api_operation_index(spark, tables_dir): return AD.api_operation_index(_t(spark, tables_dir, "api_docs"))
def api_operation_changes(spark, tables_dir): return AD.api_operation_changes(_t(spark, tables_dir, "api_docs"))
def json_docs_invalid(spark, tables_dir): return AD.json_docs_invalid(_t(spark, tables_dir, "api_docs"))


# Settings
def required_fields(spark, tables_dir): return ST.required_fields(_t(spark, tables_dir, "relay_settings"))
def relay_settings_check(spark, tables_dir): return ST.relay_settings_check(_t(spark, tables_dir, "relay_settings"))
def settings_history(spark, tables_dir): return ST.settings_history(_t(spark, tables_dir, "relay_settings"))


# Graphs, similarity and learned jobs
def folder_case_components(spark, tables_dir): return RR.folder_case_components(_t(spark, tables_dir, "feed_polls"))
def near_duplicate_records(spark, tables_dir): return RR.near_duplicate_records(_t(spark, tables_dir, "feed_polls"))


def account_activity_summary(spark, tables_dir):
    return RR.account_activity_summary(_t(spark, tables_dir, "feed_accounts"), _t(spark, tables_dir, "feed_polls"),
                                       _t(spark, tables_dir, "deliveries"), _t(spark, tables_dir, "reply_archive"),
                                       _t(spark, tables_dir, "login_pages"))


def failure_predictor(spark, tables_dir):
    from feedrelay.plans import models
    return models.failure_predictor(*_pd(spark, tables_dir))


def record_type_classifier(spark, tables_dir):
    from feedrelay.plans import models
    return models.record_type_classifier(_t(spark, tables_dir, "feed_polls"))


def relay_run_summary(spark, tables_dir): return LG.relay_run_summary(_t(spark, tables_dir, "deliveries"))
def case_delivery_status(spark, tables_dir): return RR.case_delivery_status(*_pd(spark, tables_dir))


# Acknowledgement and landing logs
def ack_results(spark, tables_dir): return AK.ack_results(_t(spark, tables_dir, "ack_log"))
def relay_run_ack_summary(spark, tables_dir): return AK.relay_run_ack_summary(_t(spark, tables_dir, "ack_log"))
def landed_poll_partitions(spark, tables_dir): return AK.landed_poll_partitions(_t(spark, tables_dir, "landing_log"))


def confirmed_not_delivered(spark, tables_dir): return CF.confirmed_not_delivered(*_pd(spark, tables_dir), _t(spark, tables_dir, "ack_log"))


def served_after_confirmation(spark, tables_dir):
    return CF.served_after_confirmation(_t(spark, tables_dir, "feed_polls"), _t(spark, tables_dir, "ack_log"))


def ack_recovery_run(spark, tables_dir):
    return acks_owed(_t(spark, tables_dir, "deliveries"), _t(spark, tables_dir, "ack_log"))
