"""Jobs over the portal bot's stored replies and login pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.functions import postback as PB
from feedrelay.functions.html_form import FORM_STATE_COLUMNS, form_state
from feedrelay.operators.sequence import latest_not_after


def response_archive(archive: DataFrame) -> DataFrame:
    """Latest write of every file name (exact name), with its bytes and the number of versions."""
    latest = archive.groupBy("name").agg(
        F.max(F.struct("seq", "saved_at", "content")).alias("l"), F.count("*").alias("versions"))
    return latest.select("name", F.col("l.seq").alias("seq"), F.col("l.saved_at").alias("saved_at"),
                         F.col("l.content").alias("content"), "versions",
                         F.octet_length("l.content").cast("int").alias("content_bytes"))


def _decoded(df: DataFrame) -> DataFrame:
    d = PB.decode(F.col("content"), F.col("status"))
    return df.select("*", *[c.alias(n) for n, c in d.items()])


def postback_outcomes(archive: DataFrame) -> DataFrame:
    """Every stored reply classified: ok, login_required, server_error, redirect or http_error."""
    return _decoded(archive).select("seq", "name", "status", "outcome", "target", "exception_id", "return_url")


def portal_reply_audit(archive: DataFrame) -> DataFrame:
    """The latest reply of each file name and whether the postback succeeded."""
    latest = archive.groupBy("name").agg(F.max(F.struct("seq", "account_id", "status", "content")).alias("l"))
    rows = latest.select("name", "l.seq", "l.account_id", "l.status", "l.content")
    return _decoded(rows).select("name", "seq", "account_id", "status", "outcome", "target", "exception_id", "return_url")


def redirect_target_counts(archive: DataFrame) -> DataFrame:
    """Redirect paths per outcome, with replies and distinct file names."""
    rows = postback_outcomes(archive).where(F.col("outcome").isin("login_required", "server_error", "redirect"))
    return rows.groupBy("outcome", F.substring_index("target", "?", 1).alias("path")).agg(
        F.count("*").alias("replies"), F.countDistinct("name").alias("names"))


def server_error_ids(archive: DataFrame) -> DataFrame:
    """Server error ids from postbacks, with replies, accounts and first/last save time."""
    rows = _decoded(archive).where((F.col("outcome") == "server_error") & F.col("exception_id").isNotNull())
    return rows.groupBy("exception_id").agg(
        F.count("*").alias("replies"), F.countDistinct("account_id").alias("accounts"),
        F.min("saved_at").alias("first_saved_at"), F.max("saved_at").alias("last_saved_at"))


def archive_versions(archive: DataFrame) -> DataFrame:
    """Per name folded (trimmed, lower case): stored names, versions, latest write, changed content."""
    folded = F.lower(J.trim_ws(F.col("name")))
    out = archive.groupBy(folded.alias("folded_name")).agg(
        F.countDistinct("name").alias("exact_names"), F.count("*").alias("versions"),
        F.max(F.struct("seq", "name")).alias("l"),
        F.countDistinct(F.sha2(F.col("content"), 256)).alias("_contents"))
    return out.select("folded_name", "exact_names", "versions", F.col("l.seq").alias("latest_seq"),
                      F.col("l.name").alias("latest_name"), (F.col("_contents") > 1).alias("changed"))


def portal_run_trace(pages: DataFrame, archive: DataFrame) -> DataFrame:
    """Every run of the portal's schedule with the login reply and the login page it rested on, and the
    first of these steps that failed."""
    replies = _decoded(archive.select("seq", "account_id", "kind", "saved_at", "status", "content")).select("seq", "account_id", "kind", "saved_at", "outcome")
    runs, logins = (replies.where(F.col("kind") == kind).drop("kind") for kind in ("schedule", "login"))
    traced = latest_not_after(runs, logins, "account_id", "saved_at", ["saved_at", "seq"], "login").withColumn("login_at", F.col("login.saved_at"))
    traced = latest_not_after(traced, pages.select("account_id", "fetched_at", "page_id", "status"), "account_id", "login_at", ["fetched_at", "page_id"], "page")
    failed = lambda outcome: F.coalesce(F.col(outcome).isin("http_error", "login_required", "server_error"), F.lit(False))
    step = (F.when(F.col("login").isNull(), "no_login").when(~F.col("page.status").eqNullSafe(200), "login_page")
            .when(failed("login.outcome"), "login").when(failed("outcome"), "schedule"))
    return traced.select("seq", "account_id", "saved_at", F.col("login.seq").alias("login_seq"), F.col("page.page_id").alias("page_id"), "outcome", step.alias("failed_step"))


def hidden_fields(pages: DataFrame) -> DataFrame:
    """View state, generator and event validation of every stored login page."""
    out = pages.select("page_id", form_state(F.col("html")).alias("s"))
    return out.select("page_id", *[F.col(f"s.{c}").alias(c) for c in FORM_STATE_COLUMNS])


def login_form_state_latest(pages: DataFrame) -> DataFrame:
    """Form state of each account's newest page fetched with status 200."""
    ok = pages.where(F.col("status") == 200)
    newest = ok.groupBy("account_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("n"))
    picked = ok.join(newest.select("account_id", F.col("n.page_id").alias("page_id")), ["account_id", "page_id"])
    s = picked.select("account_id", "page_id", "fetched_at", form_state(F.col("html")).alias("s"))
    return s.select(
        "account_id", "page_id", "fetched_at", F.length("s.viewstate").cast("int").alias("viewstate_chars"),
        F.col("s.viewstate_generator").alias("viewstate_generator"), F.col("s.event_validation").alias("event_validation"),
        ((F.col("s.viewstate") != "") & (F.col("s.viewstate_generator") != "") & (F.col("s.event_validation") != ""))
        .alias("complete"))
