"""Properties that must hold for any input, checked on generated replies and on the sample tables."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedrelay import jobs
from feedrelay.plans.polls import poll_outcomes, publication_items
from tests import brute

# Made-up provider records: ids, case numbers and texts with accents, escapes and odd values.
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), st.text(max_size=8),
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
records = st.one_of(
    st.fixed_dictionaries({"Id": st.integers(0, 10**9)},
                          optional={"NumeroProcesso": st.one_of(st.none(), st.text(max_size=25)),
                                    "Pasta": scalars, "Data": scalars, "Descricao": st.text(max_size=20)}),
    scalars)
pages = st.lists(st.lists(records, max_size=6), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=pages, pad=st.sampled_from(["", " ", "\n\t"]), ascii_only=st.booleans())
def test_bare_and_wrapped_replies_agree(spark, pages, pad, ascii_only):
    rows = []
    for i, page in enumerate(pages):
        text = json.dumps(page, ensure_ascii=ascii_only)
        rows.append((2 * i, "publication", 200, pad + text + pad))
        wrapped = json.dumps({"Total": len(page), "Publicacoes": page, "Pagina": 1}, ensure_ascii=ascii_only)
        rows.append((2 * i + 1, "publication", 200, wrapped))
    df = spark.createDataFrame(rows, "poll_id long, feed string, status int, body string")
    got = {}
    for r in publication_items(df).collect():
        got.setdefault(r.poll_id, []).append((r.pos, r.item_key, json.loads(r.item)))
    for i, page in enumerate(pages):
        want = [(p, brute.item_key(el), el) for p, el in enumerate(page)]
        assert sorted(got.get(2 * i, [])) == sorted(got.get(2 * i + 1, [])) or not page
        assert [(p, k) for p, k, _ in sorted(got.get(2 * i, []), key=lambda x: x[0])] == [(p, k) for p, k, _ in want]
    outcomes = {r.poll_id: (r.outcome, r.records) for r in poll_outcomes(df).collect()}
    assert all(o == "ok" for o, _ in outcomes.values())
    assert {pid: n for pid, (_, n) in outcomes.items()} == {r[0]: len(pages[r[0] // 2]) for r in rows}


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from feedrelay.plans import ledger as LG
    from feedrelay.plans import polls as PL
    from feedrelay.sources.tables import read_table
    polls = read_table(spark, tables_dir, "feed_polls")
    led = read_table(spark, tables_dir, "deliveries")
    for n in (1, 7):
        assert sorted(map(repr, PL.poll_outcomes(polls.repartition(n)).collect())) == \
            sorted(map(repr, PL.poll_outcomes(polls).collect()))
        assert sorted(map(repr, LG.ledger_merge_upsert(led.repartition(n, "attempt_id")).collect())) == \
            sorted(map(repr, LG.ledger_merge_upsert(led).collect()))


def test_attempts_split_into_outcomes_and_acks_cover_only_deliveries(spark, tables_dir):
    for r in jobs.delivery_status_current(spark, tables_dir).collect():
        assert r.rejected + r.no_reply <= r.attempts
        assert (r.state == "delivered") == (r.rejected + r.no_reply < r.attempts)
    delivered = {(r.feed, r.item_key) for r in jobs.delivery_status_current(spark, tables_dir).collect()
                 if r.state == "delivered"}
    for r in jobs.ack_batches(spark, tables_dir).collect():
        assert all(("publication", str(i)) in delivered for i in json.loads(r.message)["Ids"])
    sent = jobs.feed_relay_run(spark, tables_dir).select("feed", "item_key").collect()
    assert not {(r.feed, r.item_key) for r in sent} & delivered
    assert jobs.feed_relay_run(spark, tables_dir).where(F.col("item_key").isNull()).count() == 0
