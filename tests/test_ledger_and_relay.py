import json

from feedrelay import jobs
from tests import brute


def test_send_plan_matches_brute_force(spark, tables_dir):
    got = {(r.feed, r.item_key): (r.poll_id, r.pos, json.loads(r.payload), r.idempotency_key)
           for r in jobs.feed_relay_run(spark, tables_dir).collect()}
    assert got == brute.send_plan(tables_dir)


def test_delivery_failures(spark, tables_dir):
    want = {r["attempt_id"]: brute.message_of(r["body"]) for r in brute.distinct_attempts(tables_dir)
            if r["status"] is None or r["status"] >= 400}
    got = {r.attempt_id: r.message for r in jobs.delivery_failures(spark, tables_dir).collect()}
    assert got == want


def test_ack_batches(spark, tables_dir):
    got = {r.poll_id: (r.id_count, json.loads(r.message)) for r in jobs.ack_batches(spark, tables_dir).collect()}
    assert got == brute.ack_batches(tables_dir)


def test_ack_cases(spark, tables_dir):
    rows = jobs.ack_cases(spark, tables_dir).collect()
    assert {r.case_no for r in rows} == brute.ack_cases(tables_dir)
    assert all(json.loads(r.message) == {"NumeroProcesso": r.case_no} for r in rows)


def test_ledger_merge_upsert(spark, tables_dir):
    want = brute.record_state(tables_dir)
    got = jobs.ledger_merge_upsert(spark, tables_dir).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.feed, r.item_key)]
        assert (r.attempts, r.delivered, r.first_delivered_at, r.last_attempt_id, r.last_status, r.last_sent_at) == (
            w["attempts"], w["delivered"], w["first_delivered_at"], w["last_attempt_id"], w["last_status"],
            w["last_sent_at"])


def test_pending_is_records_minus_delivered(spark, tables_dir):
    state = brute.record_state(tables_dir)
    keys = {(i["feed"], i["item_key"]) for i in brute.items(tables_dir) if i["item_key"] is not None}
    want = {k for k in keys if not state.get(k, {}).get("delivered", False)}
    got = jobs.pending_items(spark, tables_dir).collect()
    assert {(r.feed, r.item_key) for r in got} == want
    assert all(r.attempted == ((r.feed, r.item_key) in state) for r in got)


def test_latest_failure_is_last_in_relay_order(spark, tables_dir):
    rej = [r for r in brute.rows(tables_dir, "deliveries") if r["status"] is not None and r["status"] >= 400]
    got = jobs.latest_failure(spark, tables_dir).collect()
    if not rej:
        assert got == []
        return
    last = max(rej, key=lambda r: ({"publication": 0, "distribution": 1}[r["feed"]], r["poll_id"], r["pos"], r["attempt_id"]))
    assert len(got) == 1 and got[0].attempt_id == last["attempt_id"] and got[0].body == last["body"]


def test_latest_failure_per_run(spark, tables_dir):
    from feedrelay.plans.ledger import latest_failure
    from feedrelay.sources.tables import read_table
    rej = [r for r in brute.rows(tables_dir, "deliveries") if r["status"] is not None and r["status"] >= 400]
    want = {}
    for r in rej:
        k = ({"publication": 0, "distribution": 1}[r["feed"]], r["poll_id"], r["pos"], r["attempt_id"])
        if r["run_id"] not in want or k > want[r["run_id"]][0]:
            want[r["run_id"]] = (k, r["attempt_id"])
    got = {r.run_id: r.attempt_id for r in latest_failure(read_table(spark, tables_dir, "deliveries"), ["run_id"]).collect()}
    assert got == {run: v[1] for run, v in want.items()}


def test_payload_mapping_can_fix_fields(spark, tables_dir):
    from pyspark.sql import functions as F
    from feedrelay.operators import envelopes as E
    from feedrelay.operators import payloads as P
    from feedrelay.sources.tables import read_table
    # A fixed test document: constant title and folder, the rest from the record.
    mapping = {"descricao": lambda v, f: F.lit("Teste"), "handlePasta": lambda v, f: F.lit(1)}
    items = E.feed_union(read_table(spark, tables_dir, "feed_polls"),
                         derive={"payload": lambda v, f: P.payload_json(v, f, mapping)})
    for r in items.select("payload").limit(50).collect():
        doc = json.loads(r.payload)
        assert list(doc) == ["descricao", "ativo", "handlePasta", "tipoDocumento", "dataDocumento"]
        assert doc["descricao"] == "Teste" and doc["handlePasta"] == 1 and doc["ativo"] is True


def test_small_batch_lookup_gives_the_same_plan(spark, tables_dir):
    from feedrelay.plans.relay import send_plan
    from feedrelay.sources.tables import read_table
    polls, led = read_table(spark, tables_dir, "feed_polls"), read_table(spark, tables_dir, "deliveries")
    assert sorted(map(repr, send_plan(polls, led, small_batch=True).collect())) == \
        sorted(map(repr, send_plan(polls, led).collect()))
