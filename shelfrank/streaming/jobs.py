"""Structured Streaming jobs over purchase and request files as they arrive.

Every job reads a file source with a declared schema (no inference), keeps
its progress in a checkpoint folder, and runs with an ``availableNow``
trigger: it processes what has arrived, stops, and the next run resumes from
the checkpoint.

Running aggregates use Spark's state store in *update* mode.  Each
micro-batch appends the keys it changed, with their new running values, to an
update log table.  A replayed batch (after a crash between the write and the
checkpoint commit) appends identical rows again, and readers take the latest
value per key, so a restart never double-counts and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfrank.operators.cleaning import parse_sale_day, with_customer_index
from shelfrank.operators.popularity import popularity_list
from shelfrank.operators.serving import answer_requests
from shelfrank.params import DEFAULT, Params
from shelfrank.sources.tables import PURCHASE_COLUMNS, REQUEST_COLUMNS, schema_of

BATCH_FILES = 1000  # a backlog is worked off in batches of this many files


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file (file sources need a folder or a glob)."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int = BATCH_FILES) -> DataFrame:
    return (
        spark.readStream.schema(schema_of(PURCHASE_COLUMNS))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = BATCH_FILES) -> DataFrame:
    return (
        spark.readStream.schema(schema_of(REQUEST_COLUMNS))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _append_batches(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(log_path)

    return write


def run_update_log(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Run an aggregating stream to the end of the available files, appending its updates."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_append_batches(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id bigint")


def latest(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Latest running value per key: running counts only grow, so the largest wins."""
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(
        F.max(F.struct(F.col(value).alias("_v"), *[F.col(c) for c in others])).alias("_l")
    ).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


# ---- clean purchase ingestion ------------------------------------------------

def ingest_purchases(spark: SparkSession, source: str, mapping: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append arriving raw purchase files to a purchase table, exactly once, and return it as the clean one.

    The Parquet file sink records committed files per batch in its own log,
    so a restarted run neither loses nor repeats rows; readers of the folder
    see only committed files.  Stored rows keep the customer's id.  The index
    replaces it when they are read, so that customers who join later, and move
    others' indexes, change nothing that is stored.
    """
    rows = read_purchase_stream(spark, source)
    query = (
        rows.withColumn("t_dat", parse_sale_day(F.col("t_dat"))).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_path)
    )
    query.awaitTermination()
    return with_customer_index(spark.read.parquet(out_path), mapping)


# ---- running daily volume -------------------------------------------------------

DAY_CUSTOMER_SCHEMA = "t_dat date, customer_id string, n bigint"


def update_daily_volume(spark: SparkSession, source: str, log_path: str, checkpoint: str) -> DataFrame:
    """Running rows and distinct buyers per sale day; late rows update their day."""
    rows = read_purchase_stream(spark, source).select(parse_sale_day(F.col("t_dat")).alias("t_dat"), "customer_id")
    counts = rows.groupBy("t_dat", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    run_update_log(counts, log_path, checkpoint)
    return daily_volume_view(read_log(spark, log_path, DAY_CUSTOMER_SCHEMA))


def daily_volume_view(log: DataFrame) -> DataFrame:
    current = latest(log, ["t_dat", "customer_id"], "n")
    return current.groupBy("t_dat").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("customer_id").alias("n_customers")
    )


# ---- outlier customers ------------------------------------------------------------

CUSTOMER_TRAIN_SCHEMA = "customer_id string, n_rows bigint, first_day date, last_day date"


def update_outlier_customers(
    spark: SparkSession, source: str, log_path: str, checkpoint: str, params: Params = DEFAULT
) -> DataFrame:
    """Customers (exact id text) with more than the threshold of train-window rows."""
    rows = read_purchase_stream(spark, source).select(parse_sale_day(F.col("t_dat")).alias("t_dat"), "customer_id")
    per = (
        rows.filter(F.col("t_dat") <= F.lit(params.train_end))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("t_dat").alias("first_day"), F.max("t_dat").alias("last_day"))
    )
    run_update_log(per, log_path, checkpoint)
    return outlier_view(read_log(spark, log_path, CUSTOMER_TRAIN_SCHEMA), params.max_transactions)


def outlier_view(log: DataFrame, max_transactions: int) -> DataFrame:
    return latest(log, ["customer_id"], "n_rows").filter(F.col("n_rows") > max_transactions).select(
        "customer_id", "n_rows", "first_day", "last_day"
    )


# ---- popularity list ----------------------------------------------------------------

PAIR_SCHEMA = "customer_id string, article_id int, n bigint"


def update_popularity(
    spark: SparkSession, source: str, mapping: DataFrame, log_path: str, checkpoint: str, params: Params = DEFAULT
) -> DataFrame:
    """Keep the fallback list current: train-window rows per (customer, article) as running state.

    The list itself is derived from the current pair counts: customers over
    the outlier threshold are dropped, buyers counted per article, top N kept,
    exactly as the batch job does on the same rows.
    """
    rows = read_purchase_stream(spark, source).withColumn("t_dat", parse_sale_day(F.col("t_dat")))
    pairs = rows.filter(F.col("t_dat") <= F.lit(params.train_end)).groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("n"))
    run_update_log(pairs, log_path, checkpoint)
    return popularity_view(read_log(spark, log_path, PAIR_SCHEMA), mapping, params)


def popularity_view(log: DataFrame, mapping: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The list from the current counts of the customers now in the register."""
    current = latest(log, ["customer_id", "article_id"], "n").join(mapping, "customer_id")
    heavy = (
        current.groupBy("customer_idx")
        .agg(F.sum("n").alias("_rows"))
        .filter(F.col("_rows") > params.max_transactions)
        .select("customer_idx")
    )
    train_pairs = current.join(heavy, "customer_idx", "left_anti")
    return popularity_list(train_pairs, params.popularity_top_n)


# ---- request answering -------------------------------------------------------------

def answer_request_stream(
    spark: SparkSession,
    source: str,
    mapping: DataFrame,
    candidates: DataFrame,
    ranked: DataFrame,
    log_path: str,
    checkpoint: str,
    default_k: int = 10,
) -> DataFrame:
    """Answer each distinct request_id once, across the whole stream and its restarts.

    ``dropDuplicates`` keeps the seen request ids in the state store; the
    answers of each micro-batch are appended to the answer table.  A replayed
    batch appends the same answers again and readers keep one per request.
    """
    requests = read_request_stream(spark, source).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(batch, mapping, candidates, ranked, default_k)
        answers.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(log_path)

    query = (
        requests.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_log(
        spark, log_path, "request_id bigint, customer_id string, k int, recommendations array<int>, source string"
    )
    return log.dropDuplicates(["request_id"]).drop("batch_id")
