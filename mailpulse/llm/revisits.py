"""Resolve "not modified" crawl records to the page content they stand for.

A crawler that asks for a page it has seen may get status 304 and no content.
Such a revisit takes the latest earlier full response for the same canonical
URL. It is resolved only if the validators (ETag, or else Last-Modified) agree.
Its headers then update those of the response, but for the ones that describe
the content itself.

The search is an as-of join without a join: captures are sorted by URL and
time into ranges of equal size, and each takes the last response before it in
its range or, at the start of a range, from the ranges before. So a URL that
holds a large part of all captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.sources.workspace import shared_folder

# Headers that describe the stored content or the connection; a 304 may not change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
)
# Query parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"^(utm_\w+|fbclid|gclid|msclkid|ref|sessionid|phpsessid|jsessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host in lower case without www and default port, path without its last slash, sorted query without tracking.

    Scheme and fragment don't count. NULL stays NULL.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    place = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"^[^/]*(/.*)?$", 1), r"/+$", "")
    query = F.when(F.contains(bare, F.lit("?")), F.regexp_extract(bare, r"\?(.*)$", 1)).otherwise("")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _plain_headers(headers: Column) -> Column:
    """Header names in lower case; of repeated names the first value stays."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(pairs, lambda e: e["key"])
    first = F.filter(pairs, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures`` (record_id, url, captured_at, status, headers).

    A capture with status 200 is a full response, one with 304 a revisit;
    others play no part. Returns record_id, canonical_url, captured_at,
    response_id (the record whose content holds), resolution and headers. The
    resolution is ``resolved``, ``changed`` (the validators differ) or
    ``no_response`` (nothing earlier); only resolved rows have a response_id
    and merged headers. Without any validator in the revisit, the response
    holds. Equal times don't count as earlier. NULL URLs and times match
    nothing. Other columns are not read.
    """
    shared_folder(captures.sparkSession)
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at",
        (F.col("status") == 200).alias("_full"), _plain_headers(F.col("headers")).alias("headers"),
    )
    # at equal times revisits come first, so that they see earlier responses only
    order = ["canonical_url", "captured_at", "_full", "record_id"]
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    response = F.when(F.col("_full") & F.col("captured_at").isNotNull(), F.struct("record_id", "headers"))
    inside = Window.partitionBy("canonical_url", "_range").orderBy(*order[1:])
    known = ranged.withColumn("_near", F.last(response, True).over(inside))
    ends = ranged.groupBy("canonical_url", "_range").agg(
        F.max_by(response, F.when(response.isNotNull(), F.struct("captured_at", "record_id"))).alias("_end")
    )
    across = Window.partitionBy("canonical_url").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("canonical_url", "_range", F.last("_end", True).over(across).alias("_far"))
    revisits = known.where(~F.col("_full")).join(carried, ["canonical_url", "_range"], "left")
    usable = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    found = revisits.withColumn("_response", F.when(usable, F.coalesce("_near", "_far")))

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    old, new = "_response.headers", "headers"
    same = F.when(tag(new).isNotNull(), tag(new).eqNullSafe(tag(old))).when(
        F.col(new)["last-modified"].isNotNull(), F.col(new)["last-modified"].eqNullSafe(F.col(old)["last-modified"])
    ).otherwise(True)
    resolution = F.when(F.col("_response").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    update = F.map_filter(new, lambda name, _: ~name.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(update, name)), update)
    resolved = F.col("resolution") == "resolved"
    return found.withColumn("resolution", resolution).select(
        "record_id", "canonical_url", "captured_at", F.when(resolved, F.col("_response.record_id")).alias("response_id"),
        "resolution", F.when(resolved, merged).alias("headers"),
    )
