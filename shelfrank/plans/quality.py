"""Data-quality checks of the raw tables: nulls, cardinalities, keys, duplicates, prices.

Profiles over many columns are computed in one scan: the columns are turned
into a long (column_name, value) table by an explode inside the scan's
projection, then grouped once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.frames import with_row
from shelfrank.operators.positions import nearest_rank_quantiles
from shelfrank.sources import tables
from shelfrank.plans.jobs import pipeline
from shelfrank.plans.sql_statements import with_base

RAW_TABLES = ("articles", "customers", "purchases")
PURCHASE_KEY = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]


def _long_form(df: DataFrame) -> DataFrame:
    """(column_name, value as text) for every cell; nulls kept as null."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])
        ).alias("_c")
    ).select("_c.column_name", "_c.v")


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    counts = _long_form(df).groupBy("column_name").agg(
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_missing"), F.count(F.lit(1)).alias("_rows")
    )
    return counts.filter(F.col("n_missing") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_missing",
        F.round(F.lit(100.0) * F.col("n_missing") / F.col("_rows"), 1).alias("pct_missing"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with nulls in each raw table: count and percent (one decimal)."""
    p = pipeline(spark, data_dir)
    parts = [null_profile_of(p.typed(t), t) for t in RAW_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _per_column_sql(table: str, columns: list[str], select: str) -> str:
    return "\nUNION ALL\n".join(select.format(table=table, col=f'"{c}"', name=c) for c in columns)


_NULL_SELECT = (
    "SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS n_missing, "
    "round(100.0 * count(*) FILTER (WHERE {col} IS NULL) / count(*), 1) AS pct_missing FROM {table}"
)
NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    _per_column_sql(t, [n for n, _ in tables.DECLARED[t]], _NULL_SELECT) for t in RAW_TABLES
) + "\n) WHERE n_missing > 0"


def column_cardinality_of(df: DataFrame, table_name: str) -> DataFrame:
    long = _long_form(df)
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    per = long.groupBy("column_name").agg(
        F.count_distinct("v").alias("n_distinct"), F.max(F.col("v").isNull()).alias("has_null")
    )
    return with_row(per, n_rows).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_distinct", "has_null", "n_rows"
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values, presence of nulls and row count of every raw column."""
    p = pipeline(spark, data_dir)
    parts = [column_cardinality_of(p.typed(t), t) for t in RAW_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_CARD_SELECT = (
    "SELECT '{table}' AS table_name, '{name}' AS column_name, count(DISTINCT {col}) AS n_distinct, "
    "bool_or({col} IS NULL) AS has_null, count(*) AS n_rows FROM {table}"
)
COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    _per_column_sql(t, [n for n, _ in tables.DECLARED[t]], _CARD_SELECT) for t in RAW_TABLES
)


def value_counts_of(df: DataFrame, column: str) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    per = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return with_row(per, total).select("value", "n", (F.col("n") / F.col("_total")).alias("share"))


def value_counts(
    spark: SparkSession, data_dir: str, table: str = "customers", column: str = "fashion_news_frequency"
) -> DataFrame:
    """Frequency and share of each value (null included) of one categorical column."""
    return value_counts_of(pipeline(spark, data_dir).typed(table), column)


VALUE_COUNTS_SQL = """
SELECT CAST(fashion_news_frequency AS VARCHAR) AS value, count(*) AS n,
       count(*) / (SELECT count(*) FROM customers) AS share
FROM customers GROUP BY 1
"""


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase customer_ids and article_ids with no match in the register or catalogue."""
    p = pipeline(spark, data_dir)
    purchases = p.typed("purchases")

    def check(name: str, key: str, ref: DataFrame) -> DataFrame:
        per_value = purchases.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        known = ref.select(key).distinct().withColumn("_known", F.lit(True))
        tagged = per_value.join(known, key, "left")
        missing = F.col("_known").isNull()
        return tagged.agg(
            F.lit(name).alias("reference"),
            F.count(F.col(key)).alias("n_distinct"),
            F.count(F.when(missing & F.col(key).isNotNull(), 1)).alias("n_missing"),
            F.coalesce(F.sum(F.when(missing & F.col(key).isNotNull(), F.col("_rows"))), F.lit(0)).alias("n_rows_missing"),
        )

    return check("customer_id", "customer_id", p.typed("customers")).unionByName(
        check("article_id", "article_id", p.typed("articles"))
    )


REFERENTIAL_CHECK_SQL = """
SELECT 'customer_id' AS reference, count(DISTINCT p.customer_id) AS n_distinct,
       count(DISTINCT p.customer_id) FILTER (WHERE c.customer_id IS NULL) AS n_missing,
       count(*) FILTER (WHERE c.customer_id IS NULL AND p.customer_id IS NOT NULL) AS n_rows_missing
FROM purchases p LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON p.customer_id = c.customer_id
UNION ALL
SELECT 'article_id', count(DISTINCT p.article_id),
       count(DISTINCT p.article_id) FILTER (WHERE a.article_id IS NULL),
       count(*) FILTER (WHERE a.article_id IS NULL AND p.article_id IS NOT NULL)
FROM purchases p LEFT JOIN (SELECT DISTINCT article_id FROM articles) a ON p.article_id = a.article_id
"""


def _tuple_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(*PURCHASE_KEY).agg(F.count(F.lit(1)).alias("n"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose five-column tuple repeats: all members, surplus copies, surplus share."""
    counts = _tuple_counts(pipeline(spark, data_dir).typed("purchases"))
    return counts.agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("n_rows_in_groups"),
        F.sum(F.col("n") - 1).alias("n_excess"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_rows_in_groups").cast("long"),
        F.coalesce("n_excess", F.lit(0)).cast("long").alias("n_excess"),
        (F.col("n_excess") / F.col("n_rows")).alias("excess_share"),
    )


TUPLES_CTE = (
    "tuples AS (SELECT t_dat, customer_id, article_id, price, sales_channel_id, count(*) AS n "
    "FROM purchases GROUP BY ALL)"
)
DUPLICATE_ROWS_SQL = f"""
WITH {TUPLES_CTE}
SELECT sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS n_rows_in_groups,
       sum(n - 1) AS n_excess, sum(n - 1) / sum(n) AS excess_share
FROM tuples
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated purchase tuple with its copy count, most copies first."""
    counts = _tuple_counts(pipeline(spark, data_dir).typed("purchases"))
    return counts.filter(F.col("n") >= 2).orderBy(F.col("n").desc(), *PURCHASE_KEY)


DUPLICATE_GROUPS_SQL = f"WITH {TUPLES_CTE} SELECT * FROM tuples WHERE n >= 2"


def repeat_histogram(spark: SparkSession, data_dir: str, max_n: int | None = None) -> DataFrame:
    """Number of distinct purchase tuples occurring exactly n times, per n."""
    counts = _tuple_counts(pipeline(spark, data_dir).typed("purchases"))
    hist = counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_tuples"))
    return hist if max_n is None else hist.filter(F.col("n") <= max_n)


REPEAT_HISTOGRAM_SQL = f"WITH {TUPLES_CTE} SELECT n, count(*) AS n_tuples FROM tuples GROUP BY n"


def bad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a zero or negative price and the articles they touch."""
    raw = pipeline(spark, data_dir).typed("purchases")
    bad = F.col("price") <= 0
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(bad, 1)).alias("n_nonpositive"),
        F.count_distinct(F.when(bad, F.col("article_id"))).alias("n_articles"),
    )


BAD_PRICES_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE price <= 0) AS n_nonpositive,
       count(DISTINCT article_id) FILTER (WHERE price <= 0) AS n_articles
FROM purchases
"""


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows priced under half or over twice their article's usual range.

    The usual range is the middle half of the article's prices; articles with
    fewer than ten rows have none.
    """
    raw = pipeline(spark, data_dir).typed("purchases")
    quartile = lambda q: F.max(F.when(F.col("q") == q, F.col("value"))).cast("float")
    usual = (
        nearest_rank_quantiles(raw, "price", [0.25, 0.75], ["article_id"])
        .filter("n >= 10")
        .groupBy("article_id")
        .agg(quartile(0.25).alias("usual_low"), quartile(0.75).alias("usual_high"), F.max("n").alias("n_sales"))
    )
    far = (F.col("price") * 2 < F.col("usual_low")) | (F.col("price") > F.col("usual_high") * 2)
    return raw.join(usual, "article_id").filter(far).select(*raw.columns, "usual_low", "usual_high", "n_sales")


PRICE_OUTLIER_ROWS_SQL = """
WITH usual AS (
  SELECT article_id, prices[CAST(floor(0.25 * (n - 1) + 0.5) AS BIGINT) + 1] AS usual_low,
         prices[CAST(floor(0.75 * (n - 1) + 0.5) AS BIGINT) + 1] AS usual_high, n AS n_sales
  FROM (SELECT article_id, list(price ORDER BY price) AS prices, count(*) AS n FROM purchases GROUP BY article_id HAVING count(*) >= 10)
)
SELECT p.*, usual_low, usual_high, n_sales FROM purchases p JOIN usual USING (article_id)
WHERE price * 2 < usual_low OR price > usual_high * 2
"""


def outlier_lookup_of(clean: DataFrame, day: dt.date, article_id: int) -> DataFrame:
    buyers = (
        clean.filter((F.col("t_dat") == F.lit(day)) & (F.col("article_id") == F.lit(article_id)))
        .filter(F.col("customer_idx").isNotNull())
        .select("customer_idx")
        .distinct()
    )
    return (
        clean.join(buyers, "customer_idx", "left_semi")
        .groupBy("customer_idx")
        .agg(F.count(F.lit(1)).alias("n_history"), F.min("t_dat").alias("first_day"), F.max("t_dat").alias("last_day"))
    )


def outlier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of the best-selling article on its busiest day, with their whole history.

    Day and article are parameters of ``outlier_lookup_of``; this entry
    point looks up the (day, article) pair with the most rows in the data.
    """
    clean = pipeline(spark, data_dir).purchases_clean()
    top = (
        clean.groupBy("t_dat", "article_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "t_dat", "article_id")
        .first()
    )
    return outlier_lookup_of(clean, top["t_dat"], int(top["article_id"]))


OUTLIER_LOOKUP_SQL = with_base(
    """
SELECT customer_idx, count(*) AS n_history, min(t_dat) AS first_day, max(t_dat) AS last_day
FROM clean WHERE customer_idx IN (
  SELECT DISTINCT c.customer_idx
  FROM clean c
  JOIN (SELECT t_dat, article_id FROM clean GROUP BY ALL ORDER BY count(*) DESC, t_dat, article_id LIMIT 1) pick
    USING (t_dat, article_id)
  WHERE c.customer_idx IS NOT NULL)
GROUP BY customer_idx
"""
)


def approx_distinct_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per article, with the exact row count."""
    raw = pipeline(spark, data_dir).typed("purchases")
    return raw.groupBy("article_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_buyers_approx"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 90th percentile per product group (exact n)."""
    p = pipeline(spark, data_dir)
    rows = p.typed("purchases").select("article_id", "price").join(
        p.typed("articles").select("article_id", "product_group_name"), "article_id"
    )
    qs = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("product_group_name").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "product_group_name",
        "n",
        *[F.col("_q")[i].cast("float").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def csv_head(spark: SparkSession, path: str, n: int = 1000) -> DataFrame:
    """The first n data lines of delimited purchase text, in file order, all columns as text.

    Files count in the order of their names, lines as they stand in the file.
    """
    place = ["_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")]
    text = tables.read_purchases_text(spark, path)
    placed = text.select(*text.columns, F.struct(*place).alias("_place"))
    return placed.orderBy("_place").limit(n).drop("_place")


def inferred_read(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with column types guessed from its content."""
    return tables.read_text_inferred(spark, path)
