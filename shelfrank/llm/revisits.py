"""Give not-modified captures of a web archive the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its content is that of the latest earlier full response of the same page, if
the validators agree, with the headers that such an answer may update.

The as-of join runs within (url, period): one page may hold a large part of all
captures, so a page's history is cut into periods.  What a period inherits is
the last response of the periods before it, one row per page and period.  Responses
travel with their headers, so nothing has to be looked up by record afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.staging import written

#: Headers that describe the transfer or the stored body; a not-modified answer must not change them.
FIXED_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive proxy-authenticate "
    "proxy-authentication-info proxy-authorization proxy-connection te trailer transfer-encoding upgrade"
).split()
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, www, default port, fragment, tracking parameter or last slash; host in lower case."""
    parts = lambda group: F.regexp_extract(F.trim(url), r"(?i)^(?:https?://)?(?:www\.)?([^/?#:]*)(?::(?:80|443)(?=[/?#]|$))?([^?#]*)(\?[^#]*)?", group)
    query = F.regexp_replace(parts(3), r"(?i)(?<=[?&])" + TRACKING + "&?", "")
    return F.concat(F.lower(parts(1)), F.regexp_replace(parts(2), "/+$", ""), F.regexp_replace(query, "[?&]+$", ""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.filter(entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, period: str = "month") -> DataFrame:
    """One row per revisit record with the response that it repeats.

    ``captures`` has record_id (unique), url, captured_at, kind (response or
    revisit), status, headers (map) and payload_digest; other columns are not
    looked at.  Returns record_id, url, captured_at, response_id,
    response_at, resolution, headers and payload_digest.

    resolution is ``resolved`` (entity tags agree, or without a pair of tags
    the modification dates), ``unverified`` (no validator to compare),
    ``changed`` (validators differ) or ``missing`` (no earlier response with
    status 200).  Only the first two carry a digest and merged headers; the
    others keep the revisit's own headers.  A response at the same instant is
    not earlier.  Of several at one instant the largest record_id counts.
    Revisits without url or time are ``missing``.  Repeated revisit rows are
    returned as often as they occur.
    """
    own_page = F.concat(F.lit(" "), F.col("record_id").cast("string"))  # a record without url is alone on its page
    is_full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("captured_at").isNotNull()
    response = F.struct(
        F.col("record_id").alias("response_id"), F.col("captured_at").alias("response_at"), F.col("headers").alias("stored"), F.col("payload_digest").alias("digest")
    )
    records = written(
        captures.filter("kind in ('response', 'revisit')")
        .withColumn("headers", lower_names(F.col("headers")))
        .select(
            "record_id", "url", "captured_at", "kind", F.coalesce(canonical_url(F.col("url")), own_page).alias("page"),
            F.date_trunc(period, "captured_at").alias("period"), F.when(F.col("kind") == "revisit", F.col("headers")).alias("headers"),
            F.when(is_full, response).alias("full"),
        ),
        "captures",
    )
    moment = F.when(F.col("full").isNotNull(), F.struct("captured_at", "record_id"))
    last = records.groupBy("page", "period").agg(F.max_by("full", moment).alias("full"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    inherited = last.select("page", "period", F.last("full", ignorenulls=True).over(before).alias("inherited"))
    # Revisits sort before responses of the same instant, which are not earlier.
    so_far = Window.partitionBy("page", "period").orderBy("captured_at", F.desc("kind"), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    joined = (
        records.withColumn("recent", F.last("full", ignorenulls=True).over(so_far))
        .filter("kind = 'revisit'")
        .join(inherited, ["page", "period"], "left")
        .select("record_id", "url", "captured_at", "headers", F.coalesce("recent", "inherited").alias("response"))
        .select("record_id", "url", "captured_at", "headers", "response.*")
    )

    tag = lambda column: F.regexp_replace(F.col(column)["etag"], "^W/", "")
    date = lambda column: F.col(column)["last-modified"]
    agrees = F.coalesce(tag("headers") == tag("stored"), date("headers") == date("stored"))
    resolution = F.when(F.col("response_at").isNull(), "missing").when(agrees.isNull(), "unverified").when(agrees, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name))
    usable = F.col("resolution").isin("resolved", "unverified")
    return joined.withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at", "response_id", "response_at", "resolution",
        F.when(usable, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("digest")).alias("payload_digest"),
    )
