"""Resolve "not modified" captures of a web archive to the response they repeat.

A revisit record stores only the headers of a 304 answer. It stands for the
latest full response captured earlier under the same canonical URL, provided its
validators agree: the entity tag if it has one, else the modification date. The
response's headers are then updated with those of the revisit, but for headers
that describe the stored body or a single connection.

Captures are ordered by URL and time over all tasks, so that a URL with most of
the captures is spread as well: within a part, the last response so far is known
from a window; one more row for each URL and part carries it into the next.

outcome is `merged`, `changed` (the validators disagree) or `missing` (no earlier
response, or no URL or date). A response of the very same time is not earlier;
of responses at one time, the one with the greatest record_id counts. Repeated
revisit rows are resolved one by one; record_id must be unique among responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemask.llm.storage import saved

#: Headers of a 304 answer that never replace those of the stored response.
BODY_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]
#: Query parameters that only name the way to a page.
TRACKING = r"(utm_[^=]*|ref|gclid|fbclid|sessionid)(=.*)?"


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, `www.`, standard port, fragment and last slash,
    with the query's parameters sorted and tracking parameters left out."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    address = F.regexp_replace(F.regexp_replace(bare, r"\?.*$", ""), r"(?i)^[a-z]+://(www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, "^[^/]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, "/.*$", 0), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, newer: Column) -> Column:
    """The stored headers with those of a 304 answer put in their place where permitted."""
    taken = F.filter(F.coalesce(newer, F.array().cast("array<struct<name: string, value: string>>")), lambda h: ~F.lower(h["name"]).isin(BODY_HEADERS))
    kept = F.filter(stored, lambda h: ~F.array_contains(F.transform(taken, lambda t: F.lower(t["name"])), F.lower(h["name"])))
    return F.concat(kept, taken)


def earlier_responses(captures: DataFrame) -> DataFrame:
    """(record_id, response_id) for each revisit with an earlier full response."""
    rows = captures.select(canonical_url(F.col("url")).alias("key"), "captured_at", "record_id", (F.col("record_type") == "response").alias("full")).filter(
        "key is not null and captured_at is not null")
    order = ["captured_at", "full", "record_id"]  # a revisit comes before responses of its time
    parts = saved(rows.repartitionByRange("key", *order).withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("full"), F.col("record_id"))
    before = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = parts.filter("full").groupBy("part", "key").agg(F.max_by("record_id", F.struct(*order)).alias("last"))
    borders = parts.select("part", "key").distinct().join(last, ["part", "key"], "left").select(
        "part", "key", F.last("last", ignorenulls=True).over(Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    found = parts.withColumn("near", F.last(response, ignorenulls=True).over(before)).filter(~F.col("full"))
    return found.join(borders, ["part", "key"]).select("record_id", F.coalesce("near", "carried").alias("response_id")).filter("response_id is not null").distinct()


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit in ``captures`` (record_id, record_type `response` or `revisit`, url,
    captured_at, headers array<struct<name, value>>, payload) with what it stands for."""
    revisits = captures.filter("record_type = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("newer"))
    stored = captures.filter("record_type = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload")
    joined = (revisits.join(earlier_responses(captures), "record_id", "left").join(stored, "response_id", "left"))
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    newer, old = F.col("newer"), F.col("stored")
    same = F.when(tag(newer).isNotNull(), tag(newer).eqNullSafe(tag(old))).when(
        header(newer, "last-modified").isNotNull(), header(newer, "last-modified").eqNullSafe(header(old, "last-modified"))).otherwise(True)
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "merged").otherwise("changed")
    merged = F.col("outcome") == "merged"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(merged, merged_headers(old, newer)).otherwise(newer).alias("headers"), F.when(merged, F.col("payload")).alias("payload"))
