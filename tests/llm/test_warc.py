import hashlib
import random

import pytest

from feedrelay.llm import warc
from feedrelay.session import new_work_path
from tests.llm.helpers import words

PAGES = "page_id bigint, url string, html string"


def archive(spark, rows):
    return warc.archive_pages(spark.createDataFrame(rows, PAGES), new_work_path(spark, "archives"))


def test_round_trip(spark):
    rng = random.Random(7)
    long = "<p>" + " ".join(words(rng, 400)) + "</p>"
    rows = [(1, None, None), (2, "http://a.example/ü x\r\n", ""), (3, "http://a.example/", long), (4, "http://b.example/", long),
            (5, "u", "short"), (6, "u", "short"), (7, "u", "x\r\n\r\ny" + long), (9, "http://c.example/", long)]
    rows += [(k, "u", f"<p>{' '.join(words(rng, 300))}</p>") for k in range(10, 60)]
    got = {int(r.record_id.strip("<>").rpartition(":")[2]): r for r in warc.read_archives(archive(spark, rows)).collect()}
    assert got.keys() == {i for i, *_ in rows}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (3, 4):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:x-page:9>", b"")
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)
    assert got[2].target_uri == "http://a.example/ü%20x%0D%0A"


def test_large_and_missing_page_ids(spark, tmp_path):
    html, large = "<p>" + "shared text " * 100, 1152921504606846979
    rows = [(large, "u", html), (large - 1, "u", html), (None, "u", html), (None, None, "own"), (-3, "u", "own too")]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    size = len(html)
    assert got == {(large, size, "response", None), (large - 1, size, "revisit", large), (None, size, "revisit", large),
                   (None, 3, "response", None), (-3, 7, "response", None)}


def test_empty_table(spark):
    assert warc.read_archives(archive(spark, [])).count() == 0


def test_broken_records_are_reported():
    good = warc.record_bytes("1", "u", b"text", hashlib.sha1(b"text").hexdigest(), 4, None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(good, "here")["payload"] == b"text"
    for broken in (good[:-1], good + b"x", good.replace(b"text\r\n", b"tex!\r\n"), good.replace(b"WARC/1.1", b"HTTP/1.1"),
                   good.replace(b"WARC-Date", b"Date"), b""):
        with pytest.raises(warc.BrokenArchive):
            warc.parse_record(broken, "here")


def test_a_cut_or_changed_file_is_reported(spark):
    name = archive(spark, [(1, "u", "page " * 50)]).first().file
    with warc.open_file(name, "read") as stream:
        content = stream.read()
    import io
    assert len(list(warc._frames(io.BytesIO(content), name))) == 1
    for broken in (content[:-3], content[1:], content[:8] + b"zz" + content[8:]):
        with pytest.raises(warc.BrokenArchive):
            list(warc._frames(io.BytesIO(broken), name))
