"""Reports that find the event before or after a time, against plain loops over the same tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from feedrelay import jobs
from feedrelay.plans import api_docs as AD
from feedrelay.plans import confirmations as CF
from feedrelay.plans import portal as PO
from feedrelay.sources.tables import ACK_LOG, API_DOCS, DELIVERIES, FEED_POLLS, LOGIN_PAGES, REPLY_ARCHIVE
from tests import brute
from tests import brute_more as B


def serves(d):
    """{(feed, key): [(polled_at, poll_id, account_id, case digits), ...]} in order."""
    polls = {p["poll_id"]: p for p in brute.distinct_polls(d)}
    out = defaultdict(list)
    for i in brute.items(d):
        if i["item_key"] is not None:
            case = i["item"].get("NumeroProcesso")
            digits = "".join(c for c in case if c in "0123456789") if isinstance(case, str) else ""
            out[i["feed"], i["item_key"]].append((i["polled_at"], i["poll_id"], i["pos"], polls[i["poll_id"]]["account_id"], digits))
    return {k: sorted(v, key=lambda r: r[:3]) for k, v in out.items()}


def confirmed_at(d, records):
    said = defaultdict(list)
    for row in brute.rows(d, "ack_log"):
        ok, message = brute.strict_json(row["message"])
        if not ok or not isinstance(message, dict) or row["status"] is None or row["status"] >= 400:
            continue
        if row["feed"] == "publication" and isinstance(message.get("Ids"), list):
            for number in message["Ids"]:
                said["publication", number].append(row["sent_at"])
        if row["feed"] == "distribution" and isinstance(message.get("NumeroProcesso"), str):
            digits = "".join(c for c in message["NumeroProcesso"] if c in "0123456789")
            if digits:
                said["distribution", digits].append(row["sent_at"])
    out = {}
    for (feed, key), rows in records.items():
        later = [t for t in said.get((feed, int(key) if feed == "publication" else rows[-1][4]), []) if t >= rows[0][0]]
        if later:
            out[feed, key] = min(later)
    return out


def test_confirmed_not_delivered(spark, tables_dir):
    records, state = serves(tables_dir), brute.record_state(tables_dir)
    want = {(*k, records[k][0][0], at, k in state, records[k][-1][0] > at) for k, at in confirmed_at(tables_dir, records).items()
            if not (k in state and state[k]["delivered"])}
    rows = [tuple(r) for r in jobs.confirmed_not_delivered(spark, tables_dir).collect()]
    assert want and len(rows) == len(want) and set(rows) == want


def test_served_after_confirmation(spark, tables_dir):
    records = serves(tables_dir)
    want = defaultdict(lambda: [0, 0, 0, None])
    for k, at in confirmed_at(tables_dir, records).items():
        for account in {r[3] for r in records[k]}:
            late = {(r[1], r[0]) for r in records[k] if r[3] == account and r[0] > at}
            row = want[k[0], account]
            row[0], row[1], row[2] = row[0] + 1, row[1] + bool(late), row[2] + len(late)
            row[3] = max([t for _, t in late] + ([row[3]] if row[3] else []), default=None)
    got = {(r.feed, r.account_id): [r.confirmed, r.served_again, r.extra_serves, r.last_served_at] for r in jobs.served_after_confirmation(spark, tables_dir).collect()}
    assert got == dict(want)


def test_only_confirmations_after_the_first_serve_count(spark):
    day = lambda n: dt.datetime(2026, 4, n)
    record = json.dumps([{"Id": 5, "NumeroProcesso": "1-2"}])  # made up, like all rows here
    polls = spark.createDataFrame([(1, 1, "publication", day(10), day(10), 200, 1, record), (2, 1, "distribution", day(10), day(10), 200, 1, record)], FEED_POLLS)
    log = spark.createDataFrame([(k, 1, feed, "x", message, day(at), status, None) for k, (feed, message, at, status) in enumerate([
        ("publication", '{"Ids":[5]}', 9, 200), ("publication", '{"Ids":[5, 6]}', 12, 200), ("publication", '{"Ids":[5]}', 11, 500),
        ("publication", '{"Ids":[5', 11, 200), ("publication", '{"Ids":["5"]}', 11, 200), ("distribution", '{"NumeroProcesso":" 12"}', 10, 204),
        ("distribution", '{"Ids":[5]}', 10, 200)])], ACK_LOG)
    found = CF.confirmed_not_delivered(polls, spark.createDataFrame([], DELIVERIES), log).collect()
    assert {(r.feed, r.confirmed_at) for r in found} == {("publication", day(12)), ("distribution", day(10))}


def test_portal_run_trace(spark, tables_dir):
    replies, pages = brute.rows(tables_dir, "reply_archive"), brute.rows(tables_dir, "login_pages")
    failed = ("http_error", "login_required", "server_error")
    want = set()
    for run in (r for r in replies if r["kind"] == "schedule"):
        logins = [r for r in replies if r["kind"] == "login" and r["account_id"] == run["account_id"] and r["saved_at"] <= run["saved_at"]]
        login = max(logins, key=lambda r: (r["saved_at"], r["seq"]), default=None)
        seen = [p for p in pages if login and p["account_id"] == run["account_id"] and p["fetched_at"] <= login["saved_at"]]
        page = max(seen, key=lambda p: (p["fetched_at"], p["page_id"]), default=None)
        outcome = lambda r: brute.postback(r["content"], r["status"])[0]
        step = ("no_login" if login is None else "login_page" if page is None or page["status"] != 200 else
                "login" if outcome(login) in failed else "schedule" if outcome(run) in failed else None)
        want.add((run["seq"], run["account_id"], run["saved_at"], login and login["seq"], page and page["page_id"], outcome(run), step))
    rows = [tuple(r) for r in jobs.portal_run_trace(spark, tables_dir).collect()]
    assert want and len(rows) == len(want) and set(rows) == want


def test_portal_run_with_ties_and_missing_steps(spark):
    at = lambda day, hour=0: dt.datetime(2026, 4, day, hour)
    reply = lambda seq, account, kind, saved, status=200: (seq, f"f{seq}", account, kind, saved, status, b"1|#||")
    archive = spark.createDataFrame([
        reply(1, 1, "login", at(1)), reply(2, 1, "login", at(1), 500), reply(3, 1, "schedule", at(1)),  # equal times: the greater seq
        reply(4, 2, "schedule", at(2)), reply(5, 2, "login", at(2, 1)),  # the login came later
        reply(6, 3, "login", at(1)), reply(7, 3, "schedule", at(9), 500), reply(8, 3, "Login", at(8)),  # days apart
        reply(9, 4, "login", at(5)), reply(10, 4, "schedule", at(5, 2))], REPLY_ARCHIVE)  # no page
    pages = spark.createDataFrame([(1, 1, at(1), 503, ""), (2, 1, at(1), 200, ""), (3, 3, at(1), 200, ""), (4, 3, at(2), 503, ""), (5, 4, at(5, 1), 200, "")], LOGIN_PAGES)
    got = {r.seq: (r.login_seq, r.page_id, r.failed_step) for r in PO.portal_run_trace(pages, archive).collect()}
    assert got == {3: (2, 2, "login"), 4: (None, None, "no_login"), 7: (6, 3, "schedule"), 10: (9, None, "login_page")}


def test_api_operation_changes(spark, tables_dir):
    bad = B.invalid_docs(tables_dir)
    operations = defaultdict(dict)
    for doc_id, path, method, operation_id in B.operations(tables_dir):
        operations[doc_id][path, method] = operation_id
    by_source, want = defaultdict(list), set()
    for doc in sorted(brute.rows(tables_dir, "api_docs"), key=lambda r: (r["fetched_at"], r["doc_id"])):
        if doc["doc_id"] not in bad:
            by_source[doc["source_url"]].append(doc["doc_id"])
    for source, ids in by_source.items():
        for before, after in zip(ids, ids[1:]):
            old, new = operations[before], operations[after]
            for key in old.keys() | new.keys():
                change = "added" if key not in old else "removed" if key not in new else "renamed" if old[key] != new[key] else None
                if change:
                    want.add((source, after, before, *key, change, new[key] if key in new else old[key]))
    rows = [tuple(r) for r in jobs.api_operation_changes(spark, tables_dir).collect()]
    assert len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("between", ["{", "[]", '{"a":1}', ""])
def test_an_unusable_description_removes_nothing(spark, between):
    doc = lambda **operations: json.dumps({"paths": {f"/{path}": {"get": {"operationId": name} if name else {}} for path, name in operations.items()}})
    texts = [doc(a="A", b="B", c=None), between, doc(a="A", b="B2", d="D"), '{"paths":{}}']
    docs = spark.createDataFrame([(k, "https://api.example.com", dt.datetime(2026, 4, 1 + k), text) for k, text in enumerate(texts)], API_DOCS)
    got = {(r.doc_id, r.previous_doc_id, r.path, r.change, r.operation_id) for r in AD.api_operation_changes(docs).collect()}
    assert got == {(2, 0, "/b", "renamed", "B2"), (2, 0, "/c", "removed", None), (2, 0, "/d", "added", "D"),
                   (3, 2, "/a", "removed", "A"), (3, 2, "/b", "removed", "B2"), (3, 2, "/d", "removed", "D")}
