import json

from feedrelay import jobs
from feedrelay.functions.html_form import first_input_values
from tests import brute


def test_postback_outcomes(spark, tables_dir):
    want = {r["seq"]: brute.postback(r["content"], r["status"]) for r in brute.rows(tables_dir, "reply_archive")}
    got = {r.seq: (r.outcome, r.target, r.exception_id, r.return_url)
           for r in jobs.postback_outcomes(spark, tables_dir).collect()}
    assert got == want


def test_response_archive_keeps_bytes(spark, tables_dir):
    latest = {}
    for r in brute.rows(tables_dir, "reply_archive"):
        if r["name"] not in latest or r["seq"] > latest[r["name"]]["seq"]:
            latest[r["name"]] = r
    got = {r.name: (r.seq, bytes(r.content)) for r in jobs.response_archive(spark, tables_dir).collect()}
    assert got == {n: (r["seq"], r["content"]) for n, r in latest.items()}


def test_hidden_fields_on_edge_markup():
    # Made-up login form markup for the test.
    page = ("<!-- <input id='__VIEWSTATE' value='no'> --><script>var s='<input id=\"__VIEWSTATE\" value=\"x\">'</script>"
            "<INPUT VALUE='a&amp;b' ID=__VIEWSTATE><input id=\"__VIEWSTATE\" value=\"late\">"
            "<input name=\"__VIEWSTATEGENERATOR\" value=\"byname\"><input id=\"__EVENTVALIDATION\" value>")
    assert first_input_values(page) == ["a&b", "", ""]
    assert first_input_values("<input id=__viewstate value=lower>") == ["", "", ""]


def test_hidden_fields_job(spark, tables_dir):
    want = {r["page_id"]: tuple(first_input_values(r["html"])) for r in brute.rows(tables_dir, "login_pages")}
    got = {r.page_id: (r.viewstate, r.viewstate_generator, r.event_validation)
           for r in jobs.hidden_fields(spark, tables_dir).collect()}
    assert got == want


def test_json_key_search(spark, tables_dir):
    for r in jobs.json_key_search(spark, tables_dir).collect():
        doc = [d for d in brute.rows(tables_dir, "api_docs") if d["doc_id"] == r.doc_id][0]["doc"]
        found, key, value = brute.key_search(doc, "Folder_AddDocument")
        assert (r.found, r.matched_key) == (found, key)
        if found:
            assert json.loads(r.value_json) == value


def test_key_search_rules(spark):
    from feedrelay.plans.api_docs import json_key_search
    docs = [
        (1, '{"a":{"InsertX":1},"InsertTop":2}'),
        (2, '{"z":{"InsertX":1},"a":{"InsertY":2}}'),
        (3, '{"s":{"zInsert":1,"aInsert":2}}'),
        (4, '{"paths":{"/d":{"post":{"operationId":"Insert"}}}}'),
        (5, '{"a":{"InsertX":1},"InsertTop":{}}'),
        (6, '{"s":"{\\"Insert\\":1}"}'),
        (7, '[{"Insert":1}]'),
        (8, '{"Insert":1'),
    ]
    df = spark.createDataFrame(docs, "doc_id long, doc string")
    got = {r.doc_id: (r.found, r.matched_key, r.value_json) for r in json_key_search(df, "Insert").collect()}
    assert got == {1: (True, "InsertTop", "2"), 2: (True, "InsertY", "2"), 3: (True, "zInsert", "1"),
                   4: (False, None, None), 5: (False, None, None), 6: (False, None, None),
                   7: (False, None, None), 8: (False, None, None)}


def test_required_fields_and_check(spark, tables_dir):
    settings = brute.rows(tables_dir, "relay_settings")
    got = {r.deploy_id: r.missing for r in jobs.required_fields(spark, tables_dir).collect()}
    assert got == {r["deploy_id"]: brute.required_missing(r) for r in settings}
    current = {}
    for r in settings:
        if r["environment"] not in current or (r["updated_at"], r["deploy_id"]) > (
                current[r["environment"]]["updated_at"], current[r["environment"]]["deploy_id"]):
            current[r["environment"]] = r
    checks = {r.environment: (r.deploy_id, r.missing, r.can_run) for r in jobs.relay_settings_check(spark, tables_dir).collect()}
    assert checks == {e: (r["deploy_id"], brute.required_missing(r), brute.required_missing(r) == "")
                      for e, r in current.items()}


def test_input_values_with_chosen_ids(spark):
    from feedrelay.functions.html_form import input_values
    # Made-up form markup for the test.
    df = spark.createDataFrame([("<form><input id=token value='t&lt;1'><input id=user></form>",), (None,)], "html string")
    got = [tuple(r.s) for r in df.select(input_values(df.html, ("token", "user", "absent")).alias("s")).collect()]
    assert got == [("t<1", "", ""), ("", "", "")]
