"""Resolution of "not modified" captures in a web archive.

A revisit record (HTTP status 304) has no body of its own.  It stands for the
latest earlier full response of the same canonical URL, provided that their
validators agree.  The response's headers are then updated with those that a
304 may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that replace those of the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
COLUMNS = ("capture_id", "url", "captured_at", "status", "headers", "digest")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash; host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    rest = F.regexp_replace(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    path = F.regexp_replace(F.regexp_replace(rest, r"\?.*$", ""), r"/$", "")
    asked = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(r"^utm_\w+="))
    query = F.array_join(F.array_sort(asked), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def resolve_revisits(captures: DataFrame, slot: str = "day") -> DataFrame:
    """One row per revisit: the response it stands for, the outcome and the merged headers.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and ``digest``; header names are compared in lower
    case, and other columns are not read.  ``outcome`` is ``resolved``;
    ``changed`` if an ETag, or else a Last-Modified date, differs;
    ``unverified`` if there is no validator to compare; or ``missing`` without
    an earlier response.  Only a resolved revisit gets headers and a digest.
    Of responses at the same time the one with the greatest id counts.  A
    revisit with a null URL or time is ``missing``.

    A URL's captures are windowed per ``slot`` of time, and the last response
    of each slot is carried on to later ones.  So a URL with a large share of
    all captures is spread over as many tasks as it has slots.
    """
    lowered = F.transform(F.map_entries("headers"), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.array_sort(F.filter(lowered, lambda e: e["value"].isNotNull()))
    rows = captures.select(*COLUMNS).select(
        "capture_id", "url", "captured_at", "status", "digest", canonical_url(F.col("url")).alias("key"),
        F.unix_micros("captured_at").alias("at"), F.date_trunc(slot, "captured_at").alias("slot"),
        F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")).alias("entries"),
    ).filter(F.col("status").isin(200, 304))
    response = F.when(F.col("status") == 200, F.struct("at", "capture_id", "captured_at", "digest", "entries"))
    rows = rows.withColumn("full", response)
    known = rows.filter("key is not null and at is not null")
    inside = Window.partitionBy("key", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    slots = known.groupBy("key", "slot").agg(F.max("full").alias("latest"))
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("carried", F.max("latest").over(before)).select("key", "slot", "carried")
    found = known.withColumn("near", F.max("full").over(inside)).filter("status = 304").join(carried, ["key", "slot"], "left")
    found = found.withColumn("base", F.coalesce("near", "carried")).drop("near", "carried")
    lost = rows.filter("status = 304 and (key is null or at is null)").withColumn("base", F.col("full"))
    return _merged(found.unionByName(lost))


def _merged(revisits: DataFrame) -> DataFrame:
    """Compare validators and merge headers; ``base`` is the response found, or null."""
    revisits = revisits.withColumn("own", _safe_map("entries")).withColumn("stored", _safe_map("base.entries"))
    tag = [F.regexp_replace(_header(F.col(c), "etag"), "^W/", "") for c in ("own", "stored")]
    date = [_header(F.col(c), "last-modified") for c in ("own", "stored")]
    agrees = F.coalesce(tag[0] == tag[1], date[0] == date[1])
    outcome = F.when(F.col("base").isNull(), "missing").when(agrees, "resolved").when(~agrees, "changed").otherwise("unverified")
    fresh = F.map_filter("own", lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(fresh), k))
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "capture_id", "url", "captured_at", "outcome", F.col("base.capture_id").alias("response_id"),
        F.col("base.captured_at").alias("response_at"), F.when(resolved, F.col("base.digest")).alias("digest"),
        F.when(resolved, F.map_concat(kept, fresh)).alias("headers"))


def _safe_map(entries: str) -> Column:
    """A map from sorted entries; of names that come twice the last value counts."""
    e = F.col(entries)
    names = F.array_distinct(F.transform(e, lambda x: x["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(e, lambda x: x["key"] == n), -1)["value"]))
