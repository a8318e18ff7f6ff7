"""Batch answering of recommendation requests and request validation.

A request names a customer by its external hex id.  Known customers with
model candidates get the first k candidates; everyone else gets the first k
articles of the popularity list.  The answer says which source it used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.popularity import list_as_row

VALID_ID = r"\A[0-9a-f]{64}\z"


def requested_lists(requests: DataFrame, mapping: DataFrame, candidates: DataFrame) -> DataFrame:
    """(customer_id, _articles): candidate ids in rank order, of the known customers among the requests.

    A list holds at most the candidate length K per customer.
    """
    asking = mapping.join(requests.select("customer_id").distinct(), "customer_id")
    return candidates.join(asking, "customer_idx").groupBy("customer_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("article_id")))), lambda x: x["article_id"]
        ).alias("_articles")
    )


def answer_requests(
    requests: DataFrame, mapping: DataFrame, candidates: DataFrame, ranked: DataFrame, default_k: int = 10
) -> DataFrame:
    """(request_id, customer_id, k, recommendations, source), one row per distinct request_id.

    Ids are matched exactly as sent.  Lists are cut to k and never padded.
    The popularity list is one broadcast row.  Lists are gathered for the
    customers who ask only, and join by the id as sent, so unknown customers
    don't share a key.
    """
    reqs = requests.dropDuplicates(["request_id"]).select(
        "request_id", "customer_id", F.coalesce(F.col("top_k"), F.lit(int(default_k))).cast("int").alias("k")
    )
    fallback = list_as_row(ranked).select(
        "_one", F.transform("_items", lambda x: x["article_id"]).alias("_popular")
    )
    joined = (
        reqs.join(requested_lists(reqs, mapping, candidates), "customer_id", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(fallback), "_one", "left")
    )
    use_model = F.col("_articles").isNotNull()
    take = F.greatest(F.col("k"), F.lit(0))
    return joined.select(
        "request_id",
        "customer_id",
        "k",
        F.when(use_model, F.slice("_articles", 1, take))
        .otherwise(F.slice(F.coalesce(F.col("_popular"), F.array().cast("array<int>")), 1, take))
        .alias("recommendations"),
        F.when(use_model, F.lit("als")).otherwise(F.lit("popularity_fallback")).alias("source"),
    )


def quarantine_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, valid): malformed customer ids with a reason, and the rest unchanged.

    reason is 'space' when trimming white space makes the id valid (checked
    first), 'case' when lower-casing does, else 'format'.
    """
    distinct = requests.dropDuplicates(["request_id"])
    cid = F.col("customer_id")
    ok = F.coalesce(cid.rlike(VALID_ID), F.lit(False))
    trimmed = F.regexp_replace(cid, r"^\s+|\s+$", "")
    reason = (
        F.when(F.coalesce(trimmed.rlike(VALID_ID), F.lit(False)), "space")
        .when(F.coalesce(F.lower(cid).rlike(VALID_ID), F.lit(False)), "case")
        .otherwise("format")
    )
    bad = distinct.filter(~ok).select("request_id", "customer_id", reason.alias("reason"))
    good = requests.filter(ok)
    return bad, good
