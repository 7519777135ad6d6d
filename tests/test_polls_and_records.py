import json

from feedrelay import jobs
from tests import brute


def test_poll_outcomes_match_brute_force(spark, tables_dir):
    got = {tuple(r) for r in jobs.poll_outcomes(spark, tables_dir).collect()}
    assert got == set(brute.poll_outcomes(tables_dir))


def test_publication_and_distribution_items(spark, tables_dir):
    for feed, job in (("publication", jobs.publication_items), ("distribution", jobs.distribution_items)):
        got = {(r.poll_id, r.pos): (r.feed, r.item_key, json.loads(r.item)) for r in job(spark, tables_dir).collect()}
        want = {(i["poll_id"], i["pos"]): (feed, i["item_key"], i["item"]) for i in brute.items(tables_dir, feed)}
        assert got == want


def test_feed_union_sequence_is_relay_order(spark, tables_dir):
    got = jobs.feed_union(spark, tables_dir).collect()
    order = sorted(got, key=lambda r: (r.feed_rank, r.poll_id, r.pos))
    assert [r.seq for r in order] == list(range(1, len(got) + 1))
    assert len(got) == len(brute.items(tables_dir))


def test_document_payloads(spark, tables_dir):
    got = {(r.poll_id, r.pos): json.loads(r.payload) for r in jobs.document_payloads(spark, tables_dir).collect()}
    want = {(i["poll_id"], i["pos"]): brute.payload(i["feed"], i["item"]) for i in brute.items(tables_dir)}
    assert got == want
    one = jobs.document_payloads(spark, tables_dir).first().payload
    assert list(json.loads(one)) == ["descricao", "ativo", "handlePasta", "tipoDocumento", "dataDocumento"]
    assert ": " not in one and ", " not in one.replace('", "', "")


def test_poll_item_counts_totals(spark, tables_dir):
    outcomes = brute.poll_outcomes(tables_dir)
    for r in jobs.poll_item_counts(spark, tables_dir).collect():
        mine = [o for o in outcomes if o[1] == r.feed]
        assert r.polls == len(mine)
        assert r.records == sum(o[4] for o in mine)
        assert r.ok_polls == sum(1 for o in mine if o[3] == "ok")


def test_record_latest_version(spark, tables_dir):
    latest = {}
    for i in brute.items(tables_dir):
        if i["item_key"] is None:
            continue
        k = (i["feed"], i["item_key"])
        if k not in latest or (i["polled_at"], i["poll_id"], i["pos"]) > (
                latest[k]["polled_at"], latest[k]["poll_id"], latest[k]["pos"]):
            latest[k] = i
    got = {(r.feed, r.item_key): (r.poll_id, r.pos, json.loads(r.item))
           for r in jobs.record_latest_version(spark, tables_dir).collect()}
    assert got == {k: (v["poll_id"], v["pos"], v["item"]) for k, v in latest.items()}


def test_case_index_counts_each_record_once(spark, tables_dir):
    rows = jobs.case_index(spark, tables_dir).collect()
    assert all(r.records == r.publications + r.distributions for r in rows)
    assert all(r.case_key.isdigit() for r in rows)
    assert len({r.case_key for r in rows}) == len(rows)


def test_record_validation_reasons_are_ordered(spark, tables_dir):
    order = ["Id", "NumeroProcesso", "Pasta", "Data"]
    for r in jobs.record_validation_quarantine(spark, tables_dir).collect():
        names = [n for n in r.missing.split(", ") if n]
        assert names == sorted(names, key=order.index)
        assert r.valid == (not names)
