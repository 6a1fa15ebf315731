"""Resolve "not modified" revisit records of a web archive to the page they stand for.

A crawler that asks for a page again may get "304 Not Modified" and stores a revisit record
without a body.  Its content is that of the latest earlier full response for the same
canonical URL, provided the validators (ETag, Last-Modified) agree; its headers are the stored
ones, updated by those a 304 answer may change.

The as-of join never gathers a URL in one task: time is cut into slices of about equal numbers
of records, running maxima are taken inside (URL, slice), and only one row per URL and slice
is carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 200_000
MAX_SLICES = 10_000

# Headers that describe the stored body or one connection: a 304 answer can't change them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|sessionid|phpsessid|jsessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www``, user, default port, fragment or tracking.

    Host names are lower-cased, query parameters sorted and a final slash dropped.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^.*@|:(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(
        F.filter(
            F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
            lambda x: (x != "") & ~F.lower(x).rlike(TRACKING_PARAMETER),
        )
    )
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def lower_headers(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the last one stays.  NULL is no headers."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(
        F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
        lambda e: F.array_position(F.slice(names, e["i"] + 2, F.size(names)), e["key"]) == 0,
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))


def validators_agree(revisit: Column, stored: Column) -> Column:
    """Whether a 304 answer confirms a stored response: by ETag if it has one, else by Last-Modified.

    ETags compare weakly.  An answer without validators confirms whatever was stored.
    """
    sent, kept = (F.regexp_replace(headers["etag"], "^W/", "") for headers in (revisit, stored))
    same_tag = F.coalesce(sent == kept, F.lit(False))
    same_date = F.coalesce(revisit["last-modified"] == stored["last-modified"], F.lit(False))
    return (
        F.when(revisit["etag"].isNotNull(), same_tag).when(revisit["last-modified"].isNotNull(), same_date).otherwise(True)
    )


def merge_headers(revisit: Column, stored: Column) -> Column:
    """The stored headers, replaced or completed by those that the 304 answer may set."""
    allowed = F.map_filter(revisit, lambda k, _: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, _: ~F.map_contains_key(allowed, k))
    return F.map_concat(kept, allowed)


def latest_earlier_response(records: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(record_id, response_id) for each revisit: the last response of its URL with an earlier time.

    ``records`` has record_id, page (canonical URL), at (timestamp) and is_response.
    """
    rows = records.count()
    slices = min(MAX_SLICES, rows // slice_rows + 1)
    cuts = records.agg(F.percentile_approx("at", [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    number = F.size(F.filter(F.array(*[F.lit(c) for c in cuts or []]).cast("array<timestamp>"), lambda c: c <= F.col("at")))
    rows = records.withColumn("slice", number).withColumn("micros", F.unix_micros("at"))
    candidate = F.when(F.col("is_response"), F.struct("micros", "record_id"))

    before = Window.partitionBy("page", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("near", F.max(candidate).over(before)).where(~F.col("is_response"))

    ends = rows.groupBy("page", "slice").agg(F.max(candidate).alias("end"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "slice", F.max("end").over(earlier).alias("far"))
    joined = inside.join(carried, ["page", "slice"], "left")
    return joined.select("record_id", F.coalesce("near", "far")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per revisit record with the response it stands for.

    ``records`` has record_id (unique), url, captured_at (timestamp), kind (``response`` or
    ``revisit``), headers (map of strings) and payload; other columns are ignored.  Returns
    record_id, status, response_id, url, captured_at, headers and payload, where status is

    - ``resolved``: headers are merged and the payload is the stored one,
    - ``changed``: the latest earlier response has other validators, so its body isn't the one seen,
    - ``missing``: no earlier response; also for a revisit with a NULL URL or time.

    Unresolved revisits keep their own headers and have no payload.  A response captured at the
    same time isn't earlier; of several at one time the largest record_id counts.
    """
    rows = records.select(
        "record_id",
        "url",
        "captured_at",
        (F.col("kind") == "response").alias("is_response"),
        lower_headers(F.col("headers")).alias("headers"),
        "payload",
    ).where(F.col("kind").isin("response", "revisit"))
    keys = rows.select("record_id", canonical_url(F.col("url")).alias("page"), F.col("captured_at").alias("at"), "is_response")
    found = latest_earlier_response(keys.dropna(subset=["page", "at"]), slice_rows)
    responses = rows.where("is_response").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("payload").alias("body")
    )
    revisits = rows.where(~F.col("is_response")).drop("payload", "is_response")
    joined = revisits.join(found, "record_id", "left").join(responses, "response_id", "left")
    status = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(validators_agree(F.col("headers"), F.col("stored")), "resolved")
        .otherwise("changed")
    )
    resolved = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id",
        "status",
        "response_id",
        "url",
        "captured_at",
        F.when(resolved, merge_headers(F.col("headers"), F.col("stored"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("payload"),
    )
