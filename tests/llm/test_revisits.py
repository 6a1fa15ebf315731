from datetime import datetime, timedelta

from pyspark.sql import functions as F

from statframe.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, payload string, status string"


def at(hours):
    return datetime(2026, 1, 1) + timedelta(hours=hours)


def resolved(spark, rows, **options):
    records = spark.createDataFrame([(*r, "clashing column") for r in rows], SCHEMA)
    return {r.record_id: r for r in resolve_revisits(records, **options).collect()}


def test_addresses_of_one_page_agree(spark):
    same = ["http://www.Example.org:80/a/?b=2&a=1#top", "https://example.org/a?a=1&utm_source=x&b=2", " example.org/a/?b=2&a=1 "]
    other = ["http://example.org/A?a=1&b=2", "http://example.org/a"]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string").select(canonical_url(F.col("url")).alias("u")).collect()
    assert {r.u for r in rows[:3]} == {"example.org/a?a=1&b=2"} and len({r.u for r in rows}) == 3


def test_takes_the_latest_earlier_response_and_checks_validators(spark):
    page = "http://e.org/p"
    rows = [
        (1, page, at(1), "response", {"ETag": '"v1"', "Content-Length": "3", "X-A": "old"}, "one"),
        (2, page, at(5), "response", {"etag": '"v2"', "Content-Length": "3"}, "two"),
        (3, page + "#x", at(3), "revisit", {"etag": 'W/"v1"', "Content-Length": "0", "x-a": "new"}, None),
        (4, page, at(5), "revisit", {"ETag": '"v1"'}, None),  # a response at the same time isn't earlier
        (5, page, at(6), "revisit", {"ETag": '"v1"'}, None),
        (6, page, at(0), "revisit", None, None),
        (7, None, at(9), "revisit", {}, None),
        (8, page, None, "revisit", {}, None),
        (9, page, at(9), "revisit", {}, None),
        (10, page, at(9), "request", {}, None),
    ]
    for slice_rows in (200_000, 2):
        found = resolved(spark, rows, slice_rows=slice_rows)
        assert {k: (r.status, r.response_id, r.payload) for k, r in found.items()} == {
            3: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", 2, None), 6: ("missing", None, None),
            7: ("missing", None, None), 8: ("missing", None, None), 9: ("resolved", 2, "two"),
        }
        assert found[3].headers == {"etag": 'W/"v1"', "content-length": "3", "x-a": "new"}


def test_empty_table(spark):
    assert resolved(spark, []) == {}
