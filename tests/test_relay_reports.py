import datetime as dt
from collections import Counter, defaultdict

from feedrelay import jobs
from tests import brute
from tests import brute_more as B


def _first_served(d):
    return {k: w["first_polled_at"] for k, w in B.dedup(d).items()}


def test_delivery_retry_run(spark, tables_dir):
    state = brute.record_state(tables_dir)
    latest = B.latest(tables_dir)
    want = {k: (latest[k]["poll_id"], latest[k]["pos"], s["attempts"]) for k, s in state.items()
            if not s["delivered"] and k in latest}
    got = {(r.feed, r.item_key): (r.poll_id, r.pos, r.failed_attempts) for r in jobs.delivery_retry_run(spark, tables_dir).collect()}
    assert got == want


def test_relay_resume_after_stop(spark, tables_dir):
    stop = dt.datetime(2026, 7, 1)
    done = {(r["feed"], r["item_key"]) for r in brute.distinct_attempts(tables_dir)
            if r["sent_at"] <= stop and brute.delivered(r["status"])}
    resumed = {p["poll_id"] for p in brute.distinct_polls(tables_dir) if p["landed_at"] > stop}
    want = {}
    for i in brute.items(tables_dir):
        k = (i["feed"], i["item_key"])
        if i["poll_id"] not in resumed or i["item_key"] is None or k in done:
            continue
        if k not in want or (i["poll_id"], i["pos"]) < want[k]:
            want[k] = (i["poll_id"], i["pos"])
    got = {(r.feed, r.item_key): (r.poll_id, r.pos) for r in jobs.relay_resume_after_stop(spark, tables_dir).collect()}
    assert got == want


def test_feed_day_reconciliation_and_wait(spark, tables_dir):
    first = _first_served(tables_dir)
    state = brute.record_state(tables_dir)
    want = defaultdict(Counter)
    for k, t in first.items():
        s = state.get(k)
        label = "unattempted" if s is None else "delivered" if s["delivered"] else "rejected" if s["rejected"] else "no_reply"
        want[(k[0], t.date())]["served"] += 1
        want[(k[0], t.date())][label] += 1
    got = {(r.feed, r.day): Counter({c: r[c] for c in ("served", "delivered", "rejected", "no_reply", "unattempted") if r[c]})
           for r in jobs.feed_day_reconciliation(spark, tables_dir).collect()}
    assert got == dict(want)
    waits = defaultdict(list)
    for k, t in first.items():
        s = state.get(k)
        if s and s["delivered"]:
            waits[(k[0], t.date().replace(day=1))].append((s["first_delivered_at"] - t).total_seconds())
    got = {(r.feed, r.month): (r.records, round(r.max_wait_seconds, 3), r.negative_waits)
           for r in jobs.time_to_delivery(spark, tables_dir).collect()}
    assert got == {k: (len(v), round(max(v), 3), sum(1 for x in v if x < 0)) for k, v in waits.items()}


def test_stale_pending(spark, tables_dir):
    as_of = dt.datetime(2026, 12, 31)
    first = _first_served(tables_dir)
    state = brute.record_state(tables_dir)
    got = {(r.feed, r.item_key): (r.age_days, r.attempted, r.last_status) for r in jobs.stale_pending(spark, tables_dir).collect()}
    want = {}
    for k, t in first.items():
        s = state.get(k)
        if (s and s["delivered"]) or t >= as_of - dt.timedelta(days=7):
            continue
        want[k] = ((as_of - t).days, s is not None, None if s is None else s["last_status"])
    assert got == want


def test_top_folders_and_cases(spark, tables_dir):
    latest = B.latest(tables_dir)
    state = brute.record_state(tables_dir)
    per = defaultdict(lambda: [0, 0])
    for k, i in latest.items():
        p = i["item"].get("Pasta") if isinstance(i["item"], dict) else None
        if isinstance(p, int) and not isinstance(p, bool):
            per[(k[0], p)][0] += 1
            per[(k[0], p)][1] += int(bool(state.get(k, {}).get("delivered")))
    want = {}
    for (feed, folder), (n, ok) in per.items():
        rank = 1 + sum(1 for (f2, _), (m, _) in per.items() if f2 == feed and m > n)
        if rank <= 10:
            want[(feed, folder)] = (n, ok, rank)
    got = {(r.feed, r.folder): (r.records, r.delivered, r.rank) for r in jobs.top_folders(spark, tables_dir).collect()}
    assert got == want
    cases = Counter()
    for k, i in latest.items():
        ck = B.case_key(B._s(i["item"], "NumeroProcesso"))
        if ck:
            cases[ck] += 1
    want = {c: (n, 1 + sum(1 for m in cases.values() if m > n)) for c, n in cases.items()}
    want = {c: v for c, v in want.items() if v[1] <= 50}
    got = {r.case_key: (r.records, r.rank) for r in jobs.records_per_case_top(spark, tables_dir).collect()}
    assert got == want


def test_feed_volume_hourly(spark, tables_dir):
    its = brute.items(tables_dir)

    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)

    served, distinct, firsts = Counter(), defaultdict(set), Counter()
    for i in its:
        served[(i["feed"], hour(i["polled_at"]))] += 1
        if i["item_key"] is not None:
            distinct[(i["feed"], hour(i["polled_at"]))].add(i["item_key"])
    for k, w in B.dedup(tables_dir).items():
        firsts[(k[0], hour(w["first_copy_t"]))] += 1
    got = {(r.feed, r.hour): (r.served, r.distinct_records, r.first_serves) for r in jobs.feed_volume_hourly(spark, tables_dir).collect()}
    assert got == {k: (n, len(distinct[k]), firsts[k]) for k, n in served.items()}


def test_ledger_counts(spark, tables_dir):
    state = brute.record_state(tables_dir)
    want = Counter((k[0], s["attempts"], s["delivered"]) for k, s in state.items())
    got = {(r.feed, r.attempts, r.delivered): r.records for r in jobs.retry_attempt_counts(spark, tables_dir).collect()}
    assert got == dict(want)
    per = defaultdict(list)
    for r in brute.distinct_attempts(tables_dir):
        if brute.delivered(r["status"]):
            per[(r["feed"], r["item_key"])].append(r["sent_at"])
    got = {(r.feed, r.item_key): (r.deliveries, r.first_sent_at, r.last_sent_at) for r in jobs.duplicate_deliveries(spark, tables_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in per.items() if len(v) >= 2}
    days = defaultdict(Counter)
    for r in brute.distinct_attempts(tables_dir):
        c = days[(r["feed"], r["sent_at"].date())]
        c["attempts"] += 1
        c["delivered"] += brute.delivered(r["status"])
        c["rejected"] += r["status"] is not None and r["status"] >= 400
        c["no_reply"] += r["status"] is None
    got = {(r.feed, r.day): (r.attempts, r.delivered, r.rejected, r.no_reply) for r in jobs.delivery_success_rate_daily(spark, tables_dir).collect()}
    assert got == {k: (c["attempts"], c["delivered"], c["rejected"], c["no_reply"]) for k, c in days.items()}


def test_latency_quantiles_rank_error(spark, tables_dir):
    per = defaultdict(list)
    for r in brute.distinct_attempts(tables_dir):
        if r["elapsed_ms"] is not None:
            per[(r["feed"], r["sent_at"].date().replace(day=1))].append(r["elapsed_ms"])
    for r in jobs.delivery_latency_quantiles(spark, tables_dir).collect():
        vals = per[(r.feed, r.month)]
        assert r.attempts == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            below = sum(1 for x in vals if x <= v) / len(vals)
            strictly = sum(1 for x in vals if x < v) / len(vals)
            assert strictly - 0.01 <= q <= below + 0.01


def test_approx_distinct_within_error(spark, tables_dir):
    cases, recs = defaultdict(set), defaultdict(set)
    for i in brute.items(tables_dir):
        k = (i["feed"], i["polled_at"].date())
        recs[k]
        ck = B.case_key(B._s(i["item"], "NumeroProcesso"))
        if ck:
            cases[k].add(ck)
        if i["item_key"] is not None:
            recs[k].add(i["item_key"])
    for r in jobs.approx_distinct_cases_daily(spark, tables_dir).collect():
        k = (r.feed, r.day)
        for est, exact in ((r.cases_approx, len(cases[k])), (r.records_approx, len(recs[k]))):
            assert abs(est - exact) <= max(1, 0.15 * exact)


def test_account_activity_summary(spark, tables_dir):
    polls = {p["poll_id"]: p["account_id"] for p in brute.distinct_polls(tables_dir)}
    state = brute.record_state(tables_dir)
    recs, ok = Counter(), Counter()
    for k, w in B.dedup(tables_dir).items():
        a = polls[w["first_poll_id"]]
        recs[a] += 1
        ok[a] += bool(state.get(k, {}).get("delivered"))
    replies = Counter(r["account_id"] for r in brute.rows(tables_dir, "reply_archive"))
    pages = Counter(r["account_id"] for r in brute.rows(tables_dir, "login_pages"))
    npolls = Counter(polls.values())
    want = {a["account_id"]: (a["feed"], npolls[a["account_id"]], recs[a["account_id"]], ok[a["account_id"]],
                              replies[a["account_id"]], pages[a["account_id"]]) for a in brute.rows(tables_dir, "feed_accounts")}
    got = {r.account_id: (r.feed, r.polls, r.records, r.delivered, r.replies, r.pages)
           for r in jobs.account_activity_summary(spark, tables_dir).collect()}
    assert got == want


def test_folder_case_components(spark, tables_dir):
    latest = B.latest(tables_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    folders = set()
    for k, i in latest.items():
        p = i["item"].get("Pasta") if isinstance(i["item"], dict) else None
        ck = B.case_key(B._s(i["item"], "NumeroProcesso"))
        if isinstance(p, int) and not isinstance(p, bool) and ck:
            folders.add(p)
            parent[find(("f", p))] = find(("c", ck))
    groups = defaultdict(set)
    for f in folders:
        groups[find(("f", f))].add(f)
    want = {f: min(g) for g in groups.values() for f in g}
    got = {r.folder: r.component for r in jobs.folder_case_components(spark, tables_dir).collect()}
    assert got == want


def test_portal_reports(spark, tables_dir):
    arch = brute.rows(tables_dir, "reply_archive")
    decoded = {r["seq"]: brute.postback(r["content"], r["status"]) for r in arch}
    ids = defaultdict(list)
    for r in arch:
        o, _, exc, _ = decoded[r["seq"]]
        if o == "server_error" and exc is not None:
            ids[exc].append(r)
    got = {r.exception_id: (r.replies, r.accounts, r.first_saved_at, r.last_saved_at)
           for r in jobs.server_error_ids(spark, tables_dir).collect()}
    assert got == {e: (len(rs), len({r["account_id"] for r in rs}), min(r["saved_at"] for r in rs),
                       max(r["saved_at"] for r in rs)) for e, rs in ids.items()}
    paths = defaultdict(list)
    for r in arch:
        o, t, _, _ = decoded[r["seq"]]
        if o in ("login_required", "server_error", "redirect"):
            paths[(o, None if t is None else t.split("?", 1)[0])].append(r["name"])
    got = {(r.outcome, r.path): (r.replies, r.names) for r in jobs.redirect_target_counts(spark, tables_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in paths.items()}
    latest = {}
    for r in arch:
        if r["name"] not in latest or r["seq"] > latest[r["name"]]["seq"]:
            latest[r["name"]] = r
    got = {r.name: (r.seq, r.account_id, r.outcome) for r in jobs.portal_reply_audit(spark, tables_dir).collect()}
    assert got == {n: (r["seq"], r["account_id"], decoded[r["seq"]][0]) for n, r in latest.items()}


def test_login_form_state_latest(spark, tables_dir):
    from feedrelay.functions.html_form import first_input_values
    newest = {}
    for p in brute.rows(tables_dir, "login_pages"):
        if p["status"] == 200 and (p["account_id"] not in newest or (p["fetched_at"], p["page_id"]) >
                                   (newest[p["account_id"]]["fetched_at"], newest[p["account_id"]]["page_id"])):
            newest[p["account_id"]] = p
    want = {}
    for a, p in newest.items():
        vs, gen, ev = first_input_values(p["html"])
        want[a] = (p["page_id"], len(vs), gen, ev, bool(vs and gen and ev))
    got = {r.account_id: (r.page_id, r.viewstate_chars, r.viewstate_generator, r.event_validation, r.complete)
           for r in jobs.login_form_state_latest(spark, tables_dir).collect()}
    assert got == want


def test_api_description_search(spark, tables_dir):
    docs = brute.rows(tables_dir, "api_docs")
    latest = {}
    for d in docs:
        if d["source_url"] not in latest or (d["fetched_at"], d["doc_id"]) > (latest[d["source_url"]]["fetched_at"], latest[d["source_url"]]["doc_id"]):
            latest[d["source_url"]] = d
    got = {r.source_url: (r.doc_id, r.found, r.matched_key) for r in jobs.api_description_search(spark, tables_dir).collect()}
    want = {}
    for s, d in latest.items():
        found, key, _ = brute.key_search(d["doc"], "Folder_AddDocument")
        want[s] = (d["doc_id"], found, key)
    assert got == want


def test_ack_coverage(spark, tables_dir):
    att = brute.distinct_attempts(tables_dir)
    ok_rows = [r for r in att if brute.delivered(r["status"])]
    listed = {str(i) for _, (_, m) in brute.ack_batches(tables_dir).items() for i in m["Ids"]}
    acked = brute.ack_cases(tables_dir)
    per = defaultdict(dict)
    for r in ok_rows:
        k = (r["feed"], r["item_key"])
        cov = (r["item_key"] in listed) if r["feed"] == "publication" else (r["case_no"] in acked)
        per[r["feed"]][k] = per[r["feed"]].get(k, False) or cov
    got = {r.feed: (r.delivered_records, r.covered, r.uncovered) for r in jobs.ack_coverage(spark, tables_dir).collect()}
    assert got == {f: (len(v), sum(v.values()), len(v) - sum(v.values())) for f, v in per.items()}


def test_case_delivery_status(spark, tables_dir):
    latest = B.latest(tables_dir)
    state = brute.record_state(tables_dir)
    want = defaultdict(Counter)
    for k, i in latest.items():
        ck = B.case_key(B._s(i["item"], "NumeroProcesso"))
        if not ck:
            continue
        s = state.get(k)
        label = "unattempted" if s is None else "delivered" if s["delivered"] else "rejected" if s["rejected"] else "no_reply"
        want[ck]["records"] += 1
        want[ck][label] += 1
    got = {r.case_key: Counter({c: r[c] for c in ("records", "delivered", "rejected", "no_reply", "unattempted") if r[c]})
           for r in jobs.case_delivery_status(spark, tables_dir).collect()}
    assert got == dict(want)
