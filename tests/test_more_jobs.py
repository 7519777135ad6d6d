import json

import pytest

from feedrelay import jobs
from tests import brute
from tests import brute_more as B


def test_envelope_shape_counts(spark, tables_dir):
    got = {(r.feed, r.status_class, r.shape): r.polls for r in jobs.envelope_shape_counts(spark, tables_dir).collect()}
    assert got == B.envelope_shapes(tables_dir)


def test_poll_landing(spark, tables_dir):
    outs = B.outcomes_by_poll(tables_dir)
    got = jobs.poll_landing(spark, tables_dir).collect()
    assert {r.poll_id for r in got} == set(outs)
    polls = {p["poll_id"]: p for p in brute.distinct_polls(tables_dir)}
    for r in got:
        p = polls[r.poll_id]
        assert (r.outcome, r.record_count) == (outs[r.poll_id][3], outs[r.poll_id][4])
        assert r.body_chars == (None if p["body"] is None else len(p["body"]))
        assert r.is_late == ((p["landed_at"] - p["polled_at"]).total_seconds() > 24 * 3600)


def test_account_poll_health(spark, tables_dir):
    got = {r.account_id: (r.active, r.polls, r.ok, r.unauthorized, r.http_error, r.transport_error, r.malformed,
                          r.records, r.last_ok_at) for r in jobs.account_poll_health(spark, tables_dir).collect()}
    assert got == B.account_health(tables_dir)


def test_unauthorized_streaks(spark, tables_dir):
    got = {tuple(r) for r in jobs.unauthorized_streaks(spark, tables_dir).collect()}
    assert got == B.streaks(tables_dir)


def test_poll_gaps(spark, tables_dir):
    got = {(r.account_id, r.before_poll_id, r.after_poll_id, round(r.gap_hours, 6))
           for r in jobs.poll_gaps(spark, tables_dir).collect()}
    assert got == B.gaps(tables_dir)


def test_late_polls(spark, tables_dir):
    got = {r.poll_id: (round(r.delay_hours, 6), r.overtaken) for r in jobs.late_polls(spark, tables_dir).collect()}
    assert got == B.late(tables_dir)


def test_delivery_status_and_counts(spark, tables_dir):
    state = brute.record_state(tables_dir)
    got = {(r.feed, r.item_key): (r.state, r.attempts, r.rejected, r.no_reply)
           for r in jobs.delivery_status_current(spark, tables_dir).collect()}
    want = {k: ("delivered" if s["delivered"] else "rejected" if s["rejected"] else "no_reply", s["attempts"],
                s["rejected"], s["no_reply"]) for k, s in state.items()}
    assert got == want


def test_failure_messages_top(spark, tables_dir):
    got = {(r.status, r.reason): (r.attempts, r.records, r.rank) for r in jobs.failure_messages_top(spark, tables_dir).collect()}
    assert got == B.messages_top(tables_dir)


def test_failure_rate_by_folder(spark, tables_dir):
    got = {r.folder_id: (r.attempts, r.failed, round(r.failure_rate, 9), r.records, r.undelivered)
           for r in jobs.failure_rate_by_folder(spark, tables_dir).collect()}
    assert got == B.folder_rates(tables_dir)


def test_record_dedup_and_changes(spark, tables_dir):
    want = B.dedup(tables_dir)
    got = {(r.feed, r.item_key): r for r in jobs.record_dedup(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        w = want[k]
        assert (r.first_poll_id, r.first_pos, r.copies, r.polls, r.first_polled_at, r.last_polled_at, r.variants) == (
            w["first_poll_id"], w["first_pos"], w["copies"], w["polls"], w["first_polled_at"], w["last_polled_at"],
            w["variants"])
    changed = {(r.feed, r.item_key): r for r in jobs.changed_records(spark, tables_dir).collect()}
    assert set(changed) == {k for k, w in want.items() if w["variants"] >= 2}
    for k, r in changed.items():
        assert json.loads(r.first_item) == want[k]["first_item"] and json.loads(r.last_item) == want[k]["last_item"]


def test_case_number_normalize(spark, tables_dir):
    got = {(r.feed, r.item_key): (r.raw, r.kind, r.digits, r.formatted)
           for r in jobs.case_number_normalize(spark, tables_dir).collect()}
    assert got == B.case_numbers(tables_dir)


def test_record_date_parse(spark, tables_dir):
    got = {(r.feed, r.item_key): (r.raw, r.form, r.doc_time) for r in jobs.record_date_parse(spark, tables_dir).collect()}
    assert got == B.date_forms(tables_dir)


def test_court_kind_volume(spark, tables_dir):
    got = {(r.month, r.court, r.kind): r.records for r in jobs.court_kind_volume(spark, tables_dir).collect()}
    assert got == B.court_kinds(tables_dir)


def test_distribution_parties(spark, tables_dir):
    got = {r.party: (r.records, r.cases) for r in jobs.distribution_parties(spark, tables_dir).collect()}
    assert got == B.parties(tables_dir)


def test_claim_value_by_court(spark, tables_dir):
    got = {r.court: (r.records, r.valued, None if r.total_value is None else round(r.total_value, 4), r.max_value)
           for r in jobs.claim_value_by_court(spark, tables_dir).collect()}
    assert got == B.claims(tables_dir)


def test_error_body_messages(spark, tables_dir):
    got = {(r.source, r.ref): (r.status, r.kind, r.message) for r in jobs.error_body_messages(spark, tables_dir).collect()}
    assert got == B.error_kinds(tables_dir)


def test_ledger_orphans(spark, tables_dir):
    got = {r.attempt_id: r.reason for r in jobs.ledger_orphans(spark, tables_dir).collect()}
    assert got == B.orphans(tables_dir)


def test_archive_versions(spark, tables_dir):
    got = {r.folded_name: (r.exact_names, r.versions, r.latest_seq, r.latest_name, r.changed)
           for r in jobs.archive_versions(spark, tables_dir).collect()}
    assert got == B.archive_versions(tables_dir)


def test_settings_history(spark, tables_dir):
    got = {r.deploy_id: (r.environment, r.newly_missing, r.restored) for r in jobs.settings_history(spark, tables_dir).collect()}
    assert got == B.settings_history(tables_dir)


def test_api_operation_index_and_invalid_docs(spark, tables_dir):
    assert {tuple(r) for r in jobs.api_operation_index(spark, tables_dir).collect()} == B.operations(tables_dir)
    got = {r.doc_id: (r.reason, r.chars) for r in jobs.json_docs_invalid(spark, tables_dir).collect()}
    assert got == B.invalid_docs(tables_dir)


def test_record_field_profile(spark, tables_dir):
    got = {(r.feed, r.field, r.json_type): (r.rows, round(r.share, 9)) for r in jobs.record_field_profile(spark, tables_dir).collect()}
    want = {k: (n, round(s, 9)) for k, (n, s) in B.field_profile(tables_dir).items()}
    assert got == want


def test_record_schema_drift(spark, tables_dir):
    assert {tuple(r) for r in jobs.record_schema_drift(spark, tables_dir).collect()} == B.schema_drift(tables_dir)


def test_near_duplicates_against_all_pairs(spark):
    # Made-up record texts for the test: a corrected republication, an unrelated text, a short one.
    from feedrelay.operators.similarity import similar_pairs
    base = " ".join(f"palavra{i} termo{i % 7}" for i in range(120))
    docs = [("publication", "1", base), ("distribution", "2", base.replace("palavra5 ", "PALAVRA5  ")),
            ("publication", "3", base.replace("palavra60", "outra")), ("publication", "4", "texto curto sem janelas"),
            ("publication", "5", " ".join(f"w{i}" for i in range(300)))]
    df = spark.createDataFrame(docs, "feed string, item_key string, texto string")
    got = {(r.feed_a, r.item_key_a, r.feed_b, r.item_key_b): r.jaccard
           for r in similar_pairs(df, ["feed", "item_key"], "texto", 0.9).collect()}
    assert set(got) == {("distribution", "2", "publication", "1"), ("distribution", "2", "publication", "3"),
                        ("publication", "1", "publication", "3")}
    assert got[("distribution", "2", "publication", "1")] == pytest.approx(1.0)


def test_time_arithmetic_ignores_session_zone(spark, tables_dir):
    names = ["poll_gaps", "late_polls", "feed_volume_hourly", "time_to_delivery", "stale_pending",
             "record_schema_drift", "relay_resume_after_stop", "record_date_parse", "document_payloads",
             "delivery_latency_quantiles", "court_kind_volume"]
    utc = {n: sorted(map(repr, getattr(jobs, n)(spark, tables_dir).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert sorted(map(repr, getattr(jobs, n)(spark, tables_dir).collect())) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_polls_with_odd_clocks(spark):
    import datetime as dt
    from feedrelay.plans.polls import late_polls
    t = dt.datetime(2026, 3, 1)
    h = dt.timedelta(hours=1)
    # Made-up polls of one account: two late ones, ties in time, and one stamped as landing
    # before it was made.
    rows = [(1, 7, "publication", t, t + 50 * h), (2, 7, "publication", t + h, t + 2 * h),
            (3, 7, "publication", t + h, t + 50 * h), (4, 7, "publication", t + 3 * h, t + 49 * h),
            (5, 7, "publication", t + 5 * h, t + 4 * h), (6, 7, "publication", t - h, t + 60 * h),
            (7, 7, "publication", t + 60 * h, t + 61 * h), (8, 8, "distribution", t, t + 30 * h)]
    df = spark.createDataFrame(rows, "poll_id long, account_id long, feed string, polled_at timestamp_ntz, landed_at timestamp_ntz")
    got = {r.poll_id: r.overtaken for r in late_polls(df).collect()}
    want = {}
    for p in rows:
        if (p[4] - p[3]).total_seconds() > 24 * 3600:
            want[p[0]] = sum(1 for q in rows if q[1] == p[1] and q[0] != p[0] and q[3] > p[3] and q[4] < p[4])
    assert got == want


def test_record_text_search(spark, tables_dir):
    term = B.fold("audiência")
    want = {}
    for k, i in B.latest(tables_dir).items():
        title = B.fold(B._s(i["item"], "Descricao") or "")
        text = B.fold(B._s(i["item"], "Texto") or "")
        if term in title or term in text:
            want[k] = (term in title, term in text, text.count(term))
    got = {(r.feed, r.item_key): (r.in_title, r.in_text, r.occurrences)
           for r in jobs.record_text_search(spark, tables_dir).collect()}
    assert got == want


def test_poll_body_sizes_and_counts(spark, tables_dir):
    outs = B.outcomes_by_poll(tables_dir)
    per = {}
    for p in brute.distinct_polls(tables_dir):
        key = (p["feed"], outs[p["poll_id"]][3])
        e = per.setdefault(key, [0, []])
        e[0] += 1
        if p["body"] is not None:
            e[1].append(len(p["body"].encode("utf-8")))
    got = {(r.feed, r.outcome): (r.polls, r.with_body, r.total_bytes, r.max_bytes,
                                 None if r.avg_bytes is None else round(r.avg_bytes, 6))
           for r in jobs.poll_body_sizes(spark, tables_dir).collect()}
    assert got == {k: (n, len(b), sum(b) if b else None, max(b) if b else None,
                       round(sum(b) / len(b), 6) if b else None) for k, (n, b) in per.items()}
    counts = {}
    for pid, feed, status, outcome, n in outs.values():
        c = counts.setdefault(feed, [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += outcome == "ok"
        c[2] += outcome == "ok" and n == 0
        c[3] += n
        c[4] = max(c[4], n)
    got = {r.feed: [r.polls, r.ok_polls, r.empty_polls, r.records, r.max_records]
           for r in jobs.poll_item_counts(spark, tables_dir).collect()}
    assert got == counts


def test_record_validation_quarantine_reasons(spark, tables_dir):
    def missing(el):
        if not isinstance(el, dict):
            return ["Id", "NumeroProcesso", "Pasta", "Data"]
        out = []
        for k in ("Id", "NumeroProcesso", "Pasta", "Data"):
            v = el.get(k)
            if k in ("Id", "Pasta"):
                ok = isinstance(v, int) and not isinstance(v, bool)
            else:
                ok = k in el and v is not None and v != ""
            if not ok:
                out.append(k)
        return out
    want = {(i["feed"], i["poll_id"], i["pos"]): ", ".join(missing(i["item"])) for i in brute.items(tables_dir)}
    got = {(r.feed, r.poll_id, r.pos): r.missing for r in jobs.record_validation_quarantine(spark, tables_dir).collect()}
    assert got == want


def test_ack_dispatch_is_both_feeds(spark, tables_dir):
    got = {(r.feed, r.ack_key): json.loads(r.message) for r in jobs.ack_dispatch(spark, tables_dir).collect()}
    want = {("publication", str(p)): m for p, (_, m) in brute.ack_batches(tables_dir).items()}
    want.update({("distribution", c): {"NumeroProcesso": c} for c in brute.ack_cases(tables_dir)})
    assert got == want


def test_equal_texts_are_paired_with_each_other_and_with_near_ones(spark):
    # Made-up record texts for the test: three copies and a corrected republication.
    from feedrelay.operators.similarity import similar_pairs
    base = " ".join(f"palavra{i} termo{i % 7}" for i in range(120))
    docs = [("publication", key, text) for key, text in (("1", base), ("2", base), ("3", base), ("4", base.replace("palavra60", "outra")))]
    df = spark.createDataFrame(docs, "feed string, item_key string, texto string")
    got = [(r.item_key_a, r.item_key_b, r.jaccard == 1) for r in similar_pairs(df, ["feed", "item_key"], "texto", 0.9).collect()]
    assert sorted(got) == [("1", "2", True), ("1", "3", True), ("1", "4", False), ("2", "3", True), ("2", "4", False), ("3", "4", False)]
