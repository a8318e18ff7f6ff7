"""Exploratory analytics of the purchase log: volumes, gaps, concentration, prices.

Each query reads the raw or the clean purchase table (every raw row, repeats
kept) and is a grouped aggregate, a window over an aggregated table, or a
nearest-rank quantile.  Orderings over a whole table (Pareto curve, ranks of
articles) use the range-partitioned position operator instead of a global
single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.frames import with_row
from shelfrank.operators.cleaning import parse_sale_day
from shelfrank.operators.positions import nearest_rank_quantiles, running_position
from shelfrank.plans.jobs import pipeline
from shelfrank.plans.sql_statements import with_base


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).purchases_clean()


def _week_start(col: str = "t_dat") -> F.Column:
    """The Monday on or before the day."""
    return F.date_trunc("week", F.col(col)).cast("date")


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows and distinct buyers (exact customer_id text) per sale day."""
    raw = pipeline(spark, data_dir).typed("purchases")
    return daily_counts(raw.withColumn("t_dat", parse_sale_day(F.col("t_dat"))))


def daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("t_dat").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers")
    )


DAILY_VOLUME_SQL = """
SELECT CAST(t_dat AS DATE) AS t_dat, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY 1
"""


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per Monday-start week."""
    return _clean(spark, data_dir).groupBy(_week_start().alias("week_start")).agg(F.count(F.lit(1)).alias("n_rows"))


WEEKLY_VOLUME_SQL = with_base(
    "SELECT CAST(date_trunc('week', t_dat) AS DATE) AS week_start, count(*) AS n_rows FROM clean GROUP BY 1"
)


def top_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n sale days with most rows, ties by earlier day."""
    per_day = _clean(spark, data_dir).groupBy("t_dat").agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("t_dat").asc()]
    # At most n rows reach the numbering window.
    return per_day.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "t_dat", "n_rows"
    )


TOP_DAYS_SQL = with_base(
    """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, t_dat) AS INTEGER) AS rank, t_dat, n_rows
FROM (SELECT t_dat, count(*) AS n_rows FROM clean GROUP BY t_dat) ORDER BY rank LIMIT 10
"""
)


def weekly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customers per Monday-start week."""
    return _clean(spark, data_dir).groupBy(_week_start().alias("week_start")).agg(
        F.count_distinct("customer_idx").alias("n_customers")
    )


WEEKLY_ACTIVE_SQL = with_base(
    "SELECT CAST(date_trunc('week', t_dat) AS DATE) AS week_start, count(DISTINCT customer_idx) AS n_customers "
    "FROM clean GROUP BY 1"
)


def trailing_windows(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (3, 7, 14, 21, 28)) -> DataFrame:
    """Customers and rows of the last n calendar days, for each n, in one pass."""
    clean = _clean(spark, data_dir)
    last = F.lit(clean.agg(F.max("t_dat")).first()[0]).cast("date")
    recent = clean.filter(F.col("t_dat") > F.date_sub(last, max(days)))
    tagged = recent.withColumn("_age", F.datediff(last, "t_dat"))
    # Each row belongs to every window whose length exceeds its age.
    exploded = tagged.select(
        "customer_idx",
        F.explode(F.filter(F.array(*[F.lit(int(d)) for d in days]), lambda d: F.col("_age") < d)).alias("n_days"),
    )
    return exploded.groupBy("n_days").agg(
        F.count_distinct("customer_idx").alias("n_customers"), F.count(F.lit(1)).alias("n_rows")
    ).select(F.col("n_days").cast("int"), "n_customers", "n_rows")


TRAILING_WINDOWS_SQL = with_base(
    """
SELECT CAST(w.n AS INTEGER) AS n_days, count(DISTINCT c.customer_idx) AS n_customers, count(*) AS n_rows
FROM clean c, (SELECT unnest([3, 7, 14, 21, 28]) AS n) w
WHERE c.t_dat > (SELECT max(t_dat) FROM clean) - CAST(w.n AS INTEGER)
GROUP BY w.n
"""
)


def purchase_gap_rows(clean: DataFrame) -> DataFrame:
    days = clean.filter(F.col("customer_idx").isNotNull()).select("customer_idx", "t_dat").distinct()
    prev = F.lag("t_dat").over(Window.partitionBy("customer_idx").orderBy("t_dat"))
    return (
        days.withColumn("_prev", prev)
        .filter(F.col("_prev").isNotNull())
        .select("customer_idx", "t_dat", F.datediff("t_dat", "_prev").cast("int").alias("gap_days"))
    )


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous purchase day of the same customer, per purchase day.

    The window per customer holds its distinct purchase days only, at most
    one per calendar day.
    """
    return purchase_gap_rows(_clean(spark, data_dir))


GAPS_CTE = """
gaps AS (
  SELECT * FROM (
    SELECT customer_idx, t_dat,
           CAST(date_diff('day', lag(t_dat) OVER (PARTITION BY customer_idx ORDER BY t_dat), t_dat) AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT customer_idx, t_dat FROM clean WHERE customer_idx IS NOT NULL)
  ) WHERE gap_days IS NOT NULL
)
"""
PURCHASE_GAPS_SQL = with_base("SELECT * FROM (WITH " + GAPS_CTE.strip() + " SELECT * FROM gaps)")


def _nearest_rank_sql(source: str, column: str, qs: list[float]) -> str:
    arr = ", ".join(repr(float(q)) for q in qs)
    return f"""
SELECT q, CAST(v AS DOUBLE) AS value, n FROM (
  SELECT qs.q, s.v, s.n, s.pos
  FROM (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS pos, count(*) OVER () AS n
        FROM {source} WHERE {column} IS NOT NULL) s,
       (SELECT unnest([{arr}]) AS q) qs
  WHERE s.pos = floor(qs.q * (s.n - 1) + 0.5)
)
"""


def gap_quantiles(spark: SparkSession, data_dir: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Nearest-rank quantiles of the gap between a customer's purchase days."""
    return nearest_rank_quantiles(purchase_gap_rows(_clean(spark, data_dir)), "gap_days", qs)


GAP_QUANTILES_SQL = with_base(
    "SELECT * FROM (WITH " + GAPS_CTE.strip() + _nearest_rank_sql("gaps", "gap_days", [0.25, 0.5, 0.75, 0.9]) + ")"
)


def activity_quantiles(
    spark: SparkSession, data_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99, 0.999, 0.9999)
) -> DataFrame:
    """Nearest-rank quantiles of purchase rows per customer, to locate the outlier tail."""
    per_customer = (
        _clean(spark, data_dir)
        .filter(F.col("customer_idx").isNotNull())
        .groupBy("customer_idx")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return nearest_rank_quantiles(per_customer, "n_rows", qs)


ACTIVITY_QUANTILES_SQL = with_base(
    "SELECT * FROM (WITH per AS (SELECT customer_idx, count(*) AS n_rows FROM clean "
    "WHERE customer_idx IS NOT NULL GROUP BY 1)"
    + _nearest_rank_sql("per", "n_rows", [0.5, 0.9, 0.95, 0.99, 0.999, 0.9999])
    + ")"
)


def describe_table(table: DataFrame) -> DataFrame:
    """count, nulls, mean, std, min, nearest-rank quartiles, max of each numeric or boolean column."""
    numeric = [
        f.name
        for f in table.schema.fields
        if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "boolean", "decimal")
    ]
    spark = table.sparkSession
    if not numeric:
        return spark.createDataFrame(
            [],
            "column_name string, count bigint, null_count bigint, mean double, std double, min double, "
            "q25 double, q50 double, q75 double, max double",
        )
    # One long table (column_name, value) so one aggregate serves every column.
    long = table.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric])
        ).alias("_c")
    ).select("_c.column_name", "_c.v")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = (
        nearest_rank_quantiles(long, "v", (0.25, 0.5, 0.75), ["column_name"])
        .groupBy("column_name")
        .agg(
            F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
            F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("q50"),
            F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"),
        )
    )
    # A table without rows still has a line for each column.
    every = spark.createDataFrame([(name,) for name in numeric], "column_name string")
    return every.join(stats, "column_name", "left").join(quart, "column_name", "left").na.fill(0, ["count", "null_count"]).select(
        "column_name", "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the clean purchase table."""
    return describe_table(_clean(spark, data_dir))


def value_histogram_of(values: DataFrame, column: str, bins: int = 60, limit: float | None = None) -> DataFrame:
    """Equal-width histogram: (bin, lower, upper, n) for bins 0..b-1; last bin holds the maximum."""
    kept = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if limit is not None:
        kept = kept.filter(F.col("v") <= F.lit(float(limit)))
    bounds = kept.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    idx = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1))
    )
    counts = (
        with_row(kept, bounds)
        .groupBy(idx.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        with_row(frame, bounds)
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .filter(F.col("lower").isNotNull())
    )


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 60, limit: float | None = 180.0) -> DataFrame:
    """Histogram of the gap between purchase days, clipped at 180 days."""
    return value_histogram_of(purchase_gap_rows(_clean(spark, data_dir)), "gap_days", bins, limit)


VALUE_HISTOGRAM_SQL = with_base(
    "SELECT * FROM (WITH "
    + GAPS_CTE.strip()
    + """,
kept AS (SELECT CAST(gap_days AS DOUBLE) AS v FROM gaps WHERE gap_days <= 180),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60.0 AS w FROM kept),
c AS (SELECT CAST(CASE WHEN b.w = 0 THEN 0 ELSE least(floor((v - b.lo) / b.w), 59) END AS INTEGER) AS bin, count(*) AS n
      FROM kept, b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, b.lo + r.bin * b.w AS lower, b.lo + r.bin * b.w + b.w AS upper,
       coalesce(c.n, 0) AS n
FROM (SELECT unnest(range(0, 60)) AS bin) r CROSS JOIN b LEFT JOIN c ON c.bin = r.bin
WHERE b.lo IS NOT NULL)"""
)


def article_sales_of(clean: DataFrame) -> DataFrame:
    per_article = clean.groupBy("article_id").agg(F.count(F.lit(1)).alias("n_sales"))
    ranked = running_position(per_article, [F.col("n_sales").desc(), F.col("article_id").asc()], start_col="_pos")
    return ranked.select("article_id", "n_sales", (F.col("_pos") + 1).alias("rank"))


def article_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per article with its sales rank (most sold first, ties by article_id)."""
    return article_sales_of(_clean(spark, data_dir))


ARTICLE_SALES_CTE = """
sales AS (
  SELECT article_id, n_sales, row_number() OVER (ORDER BY n_sales DESC, article_id) AS rank
  FROM (SELECT article_id, count(*) AS n_sales FROM clean GROUP BY article_id)
)
"""
ARTICLE_SALES_SQL = with_base("SELECT * FROM (WITH " + ARTICLE_SALES_CTE.strip() + " SELECT * FROM sales)")


def pareto_curve_of(clean: DataFrame) -> DataFrame:
    sales = article_sales_of(clean)
    cum = running_position(sales, ["rank"], weight="n_sales", start_col="_before")
    totals = sales.agg(F.sum("n_sales").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return with_row(cum, totals).select(
        "rank",
        "article_id",
        ((F.col("_before") + F.col("n_sales")) / F.col("_s")).alias("cum_sales_share"),
        (F.col("rank") / F.col("_n")).alias("cum_articles_share"),
    )


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of sales against cumulative share of articles, most sold first."""
    return pareto_curve_of(_clean(spark, data_dir))


PARETO_CTE = (
    ARTICLE_SALES_CTE.strip()
    + """,
curve AS (
  SELECT rank, article_id,
         sum(n_sales) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / (SELECT sum(n_sales) FROM sales) AS cum_sales_share,
         rank / (SELECT count(*) FROM sales) AS cum_articles_share
  FROM sales
)
"""
)
PARETO_CURVE_SQL = with_base("SELECT * FROM (WITH " + PARETO_CTE.strip() + " SELECT * FROM curve)")


def pareto_thresholds(spark: SparkSession, data_dir: str, targets: tuple[float, ...] = (0.5, 0.8)) -> DataFrame:
    """Smallest share of top articles covering each target share of sales."""
    curve = pareto_curve_of(_clean(spark, data_dir))
    hits = curve.select(
        "rank", "cum_articles_share", F.explode(F.filter(F.array(*[F.lit(float(t)) for t in targets]), lambda t: F.col("cum_sales_share") >= t)).alias("target")
    )
    return hits.groupBy("target").agg(F.min(F.struct("rank", "cum_articles_share")).alias("_f")).select(
        "target", F.col("_f.cum_articles_share").alias("articles_share"), F.col("_f.rank").alias("n_articles")
    )


PARETO_THRESHOLDS_SQL = with_base(
    "SELECT * FROM (WITH "
    + PARETO_CTE.strip()
    + """
SELECT t.target, arg_min(c.cum_articles_share, c.rank) AS articles_share, min(c.rank) AS n_articles
FROM (SELECT unnest([0.5, 0.8]) AS target) t JOIN curve c ON c.cum_sales_share >= t.target
GROUP BY t.target)"""
)


def customer_activity(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n customers (null ids as one group) with the most rows over the whole history."""
    per = _clean(spark, data_dir).groupBy("customer_idx").agg(F.count(F.lit(1)).alias("n_total_transactions"))
    order = [F.col("n_total_transactions").desc(), F.col("customer_idx").asc_nulls_last()]
    return per.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_idx", "n_total_transactions"
    )


CUSTOMER_ACTIVITY_SQL = with_base(
    """
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_idx ASC NULLS LAST) AS INTEGER) AS rank,
       customer_idx, n AS n_total_transactions
FROM (SELECT customer_idx, count(*) AS n FROM clean GROUP BY customer_idx)
ORDER BY rank LIMIT 15
"""
)


def cold_start_rates(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2020, 8, 11)) -> DataFrame:
    """Share of customers (null as one value) and articles after the cut never seen before it."""
    clean = _clean(spark, data_dir)
    before = F.col("t_dat") <= F.lit(cut)

    def rate(kind: str, key: str) -> DataFrame:
        # Null keys become a marker so that null counts as one value.
        k = F.coalesce(F.col(key).cast("string"), F.lit("\u0000null"))
        per_key = clean.groupBy(k.alias("_k")).agg(
            F.max(before.cast("int")).alias("_before"), F.max((~before).cast("int")).alias("_after")
        )
        return per_key.filter(F.col("_after") == 1).agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("n_after"),
            F.count(F.when(F.col("_before") == 0, 1)).alias("n_cold"),
        )

    out = rate("customers", "customer_idx").unionByName(rate("articles", "article_id"))
    return out.withColumn("share", F.when(F.col("n_after") > 0, F.col("n_cold") / F.col("n_after")))


COLD_START_RATES_SQL = with_base(
    """
SELECT kind, count(*) AS n_after, count(*) FILTER (WHERE NOT seen_before) AS n_cold,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT seen_before) / count(*) END AS share
FROM (
  SELECT 'customers' AS kind, coalesce(CAST(customer_idx AS VARCHAR), '<null>') AS k,
         bool_or(t_dat <= DATE '2020-08-11') AS seen_before, bool_or(t_dat > DATE '2020-08-11') AS seen_after
  FROM clean GROUP BY 2
  UNION ALL
  SELECT 'articles', CAST(article_id AS VARCHAR), bool_or(t_dat <= DATE '2020-08-11'), bool_or(t_dat > DATE '2020-08-11')
  FROM clean GROUP BY 2
) WHERE seen_after GROUP BY kind
"""
)


def price_variation_of(clean: DataFrame, min_sales: int = 10) -> DataFrame:
    per = (
        clean.groupBy("article_id")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
            F.stddev_samp("price").alias("price_std"),
            F.count(F.lit(1)).alias("n_sales"),
        )
        .filter(F.col("n_sales") >= min_sales)
        .withColumn("price_range", (F.col("max_price") - F.col("min_price")).cast("float"))
    )
    ranked = running_position(per, [F.col("price_std").desc_nulls_last(), F.col("article_id").asc()], start_col="_p")
    return ranked.withColumn("position", F.col("_p") + 1).drop("_p")


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price spread of articles sold at least ten times, most variable first."""
    return price_variation_of(_clean(spark, data_dir))


PRICE_VARIATION_CTE = """
pv AS (
  SELECT *, row_number() OVER (ORDER BY price_std DESC NULLS LAST, article_id) AS position FROM (
    SELECT article_id, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
           stddev_samp(price) AS price_std, count(*) AS n_sales, CAST(max(price) - min(price) AS FLOAT) AS price_range
    FROM clean GROUP BY article_id HAVING count(*) >= 10
  )
)
"""
PRICE_VARIATION_SQL = with_base("SELECT * FROM (WITH " + PRICE_VARIATION_CTE.strip() + " SELECT * FROM pv)")


def price_constancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of frequently sold articles with one price; median std of the others."""
    pv = price_variation_of(_clean(spark, data_dir))
    return pv.agg(
        F.try_divide(F.count(F.when(F.coalesce(F.col("price_std"), F.lit(0.0)) == 0, 1)), F.count(F.lit(1))).alias("constant_share"),
        F.median(F.when(F.col("price_std") > 0, F.col("price_std"))).alias("median_std"),
        F.count(F.lit(1)).alias("n_articles"),
    )


PRICE_CONSTANCY_SQL = with_base(
    "SELECT * FROM (WITH "
    + PRICE_VARIATION_CTE.strip()
    + """
SELECT count(*) FILTER (WHERE coalesce(price_std, 0) = 0) / count(*) AS constant_share,
       median(price_std) FILTER (WHERE price_std > 0) AS median_std, count(*) AS n_articles FROM pv)"""
)


def age_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer age median and nearest-rank quartiles per catalogue index, over purchase rows.

    Rows are counted per customer and index before the ages are joined, then
    per index and age, so neither a busy customer nor a large index is a hot key.
    """
    p = pipeline(spark, data_dir)
    counted = (
        p.purchases_clean()
        .join(p.articles().select("article_id", "index_name"), "article_id")
        .groupBy("customer_idx", "index_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(p.customers_clean().filter("age is not null").select("customer_idx", "age"), "customer_idx")
        .groupBy("index_name", "age")
        .agg(F.sum("n").alias("n"))
    )
    index = Window.partitionBy("index_name")
    placed = counted.withColumn("total", F.sum("n").over(index)).withColumn("upto", F.sum("n").over(index.orderBy("age")))

    def at(q: float) -> Column:
        """The age at the nearest place to this share of the ordered rows: the first that reaches it."""
        return F.min(F.when(F.col("upto") > F.floor(q * (F.col("total") - 1) + 0.5), F.col("age"))).cast("double")

    return (
        placed.groupBy("index_name")
        .agg(
            F.percentile("age", 0.5, F.col("n")).alias("median_age"),
            at(0.25).alias("q25_age"),
            at(0.75).alias("q75_age"),
            F.sum("n").alias("n_transactions"),
        )
        .select(
            "index_name",
            "median_age",
            "q25_age",
            "q75_age",
            "n_transactions",
            F.greatest(F.col("median_age") - F.col("q25_age"), F.lit(0.0)).alias("err_low"),
            F.greatest(F.col("q75_age") - F.col("median_age"), F.lit(0.0)).alias("err_high"),
        )
        .orderBy("median_age")
    )


AGE_BY_CATEGORY_SQL = with_base(
    """
SELECT index_name, median_age, q25_age, q75_age, n_transactions,
       greatest(median_age - q25_age, 0.0) AS err_low, greatest(q75_age - median_age, 0.0) AS err_high
FROM (
  SELECT a.index_name,
         CAST(median(cc.age) AS DOUBLE) AS median_age,
         count(*) AS n_transactions,
         list(cc.age ORDER BY cc.age) AS ages
  FROM clean c JOIN clean_customers cc ON c.customer_idx = cc.customer_idx
               JOIN articles a ON c.article_id = a.article_id
  WHERE cc.age IS NOT NULL GROUP BY a.index_name
), LATERAL (SELECT CAST(ages[CAST(floor(0.25 * (len(ages) - 1) + 0.5) AS BIGINT) + 1] AS DOUBLE) AS q25_age,
                   CAST(ages[CAST(floor(0.75 * (len(ages) - 1) + 0.5) AS BIGINT) + 1] AS DOUBLE) AS q75_age)
ORDER BY median_age
"""
)


def weekly_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per Monday-start week and sales channel."""
    return _clean(spark, data_dir).groupBy(_week_start().alias("week_start"), "sales_channel_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


WEEKLY_CHANNEL_SQL = with_base(
    "SELECT CAST(date_trunc('week', t_dat) AS DATE) AS week_start, sales_channel_id, count(*) AS n_rows "
    "FROM clean GROUP BY 1, 2"
)


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share (percent) of purchase rows made through sales channel 2."""
    per = _clean(spark, data_dir).groupBy(F.trunc("t_dat", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("sales_channel_id") == 2, 1)).alias("_n2"),
    )
    n2 = F.when(F.col("_n2") > 0, F.col("_n2"))
    return per.select("month", "total", n2.alias("n_channel_2"), (F.lit(100.0) * n2 / F.col("total")).alias("channel_2_share_pct"))


CHANNEL_SHARE_SQL = with_base(
    """
SELECT month, total, n2 AS n_channel_2, 100.0 * n2 / total AS channel_2_share_pct FROM (
  SELECT CAST(date_trunc('month', t_dat) AS DATE) AS month, count(*) AS total,
         nullif(count(*) FILTER (WHERE sales_channel_id = 2), 0) AS n2
  FROM clean GROUP BY 1)
"""
)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale day, number of days and the three table sizes."""
    p = pipeline(spark, data_dir)
    days = p.typed("purchases").select(parse_sale_day(F.col("t_dat")).alias("d")).agg(
        F.min("d").alias("min_date"), F.max("d").alias("max_date"), F.count(F.lit(1)).alias("n_transactions")
    )
    n_c = p.typed("customers").agg(F.count(F.lit(1)).alias("n_customers"))
    n_a = p.typed("articles").agg(F.count(F.lit(1)).alias("n_articles"))
    one = F.lit(1)
    return (
        days.withColumn("_one", one)
        .join(n_c.withColumn("_one", one), "_one")
        .join(n_a.withColumn("_one", one), "_one")
        .select(
            "min_date",
            "max_date",
            (F.datediff("max_date", "min_date") + 1).cast("int").alias("n_days"),
            "n_transactions",
            "n_customers",
            "n_articles",
        )
    )


DATE_RANGE_SQL = """
SELECT min(CAST(t_dat AS DATE)) AS min_date, max(CAST(t_dat AS DATE)) AS max_date,
       CAST(date_diff('day', min(CAST(t_dat AS DATE)), max(CAST(t_dat AS DATE))) + 1 AS INTEGER) AS n_days,
       count(*) AS n_transactions, (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(*) FROM articles) AS n_articles
FROM purchases
"""
