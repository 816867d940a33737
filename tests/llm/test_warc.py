"""Web archives of small made-up pages."""

import hashlib
import random

from vaultline.llm.warc import archive_pages, merge_runs, url_key


def test_merge_equals_sort():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randrange(20), rng.randrange(3)) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_key():
    assert url_key("https://www.Blog.example.com:443/A/b?Q=1#top") == "com,example,blog)/a/b?q=1"
    assert url_key("http://example.com:8080") == "com,example:8080)/"
    assert url_key(None) == ")/" and url_key("http://[broken") == "http://%5Bbroken"


def test_archived_pages_read_back(spark):
    big, other = "<p>ü</p>" * 200, "<p>x</p>" * 200
    pages = [(1, "http://b.example/1", big), (2, "http://a.example/", other), (3, "http://b.example/1", big), (4, None, None),
             (5, "http://a.example/x y\n", "small"), (6, "http://a.example/", "small"), (9, "http://b.example/1", big)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in archive_pages(table).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        payload, r = (html or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if key in (1, 3) else ("response", None))
    order = sorted(got.values(), key=lambda r: r.position)
    assert order == sorted(order, key=lambda r: (r.url_key, r.captured_at, r.page_id))
    assert archive_pages(table.limit(0)).count() == 0
