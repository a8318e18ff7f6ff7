"""Customers who join and leave: purchases loaded delivery by delivery, and erasure on request.

Both keep every other customer's index, so tables and models built earlier
stay usable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfrank.operators.cleaning import clean_purchases, parse_sale_day
from shelfrank.operators.positions import dense_index
from shelfrank.params import DEFAULT
from shelfrank.plans.jobs import pipeline
from shelfrank.plans.pipeline import Pipeline
from shelfrank.plans.sql_statements import with_base
from shelfrank.workspace import checkpoint_root, claim_name, modified_at

CUSTOMERS = "customer_id string, customer_idx bigint, delivery int"
PURCHASES = "t_dat date, customer_idx bigint, article_id int, price float, sales_channel_id tinyint"


class DeliveredPurchases:
    """Customer indexes and clean purchases that grow by numbered deliveries.

    A delivery's rows are written apart and become visible by renaming one
    folder to ``deliveries/N``.  Until then the earlier state stays as it is,
    and what earlier deliveries wrote is never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/deliveries/*/{table}")
        except AnalysisException:  # nothing has been delivered
            return self.spark.createDataFrame([], schema)

    def customers(self) -> DataFrame:
        """Every customer id so far, its index, and the delivery it came with."""
        return self._read("customers", CUSTOMERS)

    def purchases(self) -> DataFrame:
        """The clean purchase table so far."""
        return self._read("purchases", PURCHASES)

    def load(self, number: int, customers: DataFrame, purchases: DataFrame) -> bool:
        """Add delivery ``number`` (from 1); one loaded before changes nothing and gives False.

        New ids are numbered in byte order after the highest index so far.
        Purchases of ids that no delivery named keep a null index.
        """
        target = f"{self.root}/deliveries/{number}"
        if modified_at(self.spark, target) is not None:
            return False
        if number > 1 and modified_at(self.spark, f"{self.root}/deliveries/{number - 1}") is None:
            raise ValueError(f"delivery {number - 1} has not been loaded")
        known = self.customers()
        first_free = known.agg(F.coalesce(F.max("customer_idx") + 1, F.lit(0))).first()[0]
        new = customers.filter("customer_id is not null").join(known, "customer_id", "left_anti")
        numbered = dense_index(new, ["customer_id"], "place").select(
            "customer_id", (F.col("place") + first_free).alias("customer_idx"), F.lit(number).alias("delivery")
        )
        written = f"{self.root}/arriving/{uuid.uuid4().hex}"
        numbered.write.parquet(f"{written}/customers")
        mapping = known.unionByName(self.spark.read.schema(CUSTOMERS).parquet(f"{written}/customers"))
        clean_purchases(purchases, mapping.select("customer_id", "customer_idx")).write.parquet(f"{written}/purchases")
        return claim_name(self.spark, written, target)


def incremental_load_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the raw purchases in three deliveries by sale day; each customer's index, delivery and purchase rows.

    The deliveries end with the train window, the valid window and the data.
    A customer comes with the first delivery that holds a purchase of theirs,
    or with the first one.  ``store_dir`` keeps what was loaded, and a
    repeated run adds only what is missing; without it a new location is used.
    """
    p = pipeline(spark, data_dir)
    day = F.col("day")
    number = F.when(day <= F.lit(DEFAULT.train_end), 1).when(day <= F.lit(DEFAULT.valid_end), 2).otherwise(3)
    purchases = p.typed("purchases").withColumn("day", parse_sale_day(F.col("t_dat"))).withColumn("delivery", number).drop("day")
    register = p.typed("customers").select("customer_id")
    first = purchases.groupBy("customer_id").agg(F.min("delivery").alias("delivery"))
    arrivals = p.stages.table(
        "customer_arrivals",
        lambda: register.distinct().join(first, "customer_id", "left").select("customer_id", F.coalesce("delivery", F.lit(1)).alias("delivery")),
    )
    store = DeliveredPurchases(spark, store_dir or f"{checkpoint_root(spark)}/shelfrank-deliveries/{uuid.uuid4().hex}")
    for n in (1, 2, 3):
        store.load(n, arrivals.filter(F.col("delivery") == n).select("customer_id"), purchases.filter(F.col("delivery") == n).drop("delivery"))
    counts = store.purchases().groupBy("customer_idx").agg(F.count(F.lit(1)).alias("n_purchases"))
    return register.join(store.customers(), "customer_id", "left").join(counts, "customer_idx", "left").select(
        "customer_id", "customer_idx", "delivery", F.coalesce("n_purchases", F.lit(0)).alias("n_purchases")
    )


INCREMENTAL_LOAD_JOB_SQL = """
WITH bought AS (
  SELECT customer_id, count(*) AS n_purchases,
         min(CASE WHEN CAST(t_dat AS DATE) <= DATE '2020-08-11' THEN 1
                  WHEN CAST(t_dat AS DATE) <= DATE '2020-09-01' THEN 2 ELSE 3 END) AS delivery
  FROM purchases GROUP BY customer_id
),
numbered AS (
  SELECT customer_id, coalesce(delivery, 1) AS delivery, coalesce(n_purchases, 0) AS n_purchases,
         row_number() OVER (ORDER BY coalesce(delivery, 1), customer_id) - 1 AS customer_idx
  FROM (SELECT DISTINCT customer_id FROM customers) LEFT JOIN bought USING (customer_id)
)
SELECT customer_id, customer_idx, delivery, n_purchases FROM customers JOIN numbered USING (customer_id)
"""


def stored_rows(p: Pipeline) -> dict[str, int]:
    """Rows of each stored table that holds customers; Parquet answers this from its file footers."""
    tables = {
        "customer_id_mapping": p.mapping(), "customers": p.customers_clean(), "purchases": p.purchases_clean(),
        "train": p.train(), "valid": p.valid(), "test": p.test(), "candidates": p.candidates(),
    }
    return {name: table.count() for name, table in tables.items()}


def erase_customers_job(spark: SparkSession, data_dir: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from stored tables and the factor model; rows of each table before, removed and after.

    ``customer_ids`` has a column customer_id; by default those who left the
    club go.  The tables are first written to a location of their own.
    """
    root = f"{checkpoint_root(spark)}/shelfrank-erasure/{uuid.uuid4().hex}"
    return erase_customers(Pipeline(spark, data_dir, work_dir=root), customer_ids)


def erase_customers(p: Pipeline, customer_ids: DataFrame | None = None) -> DataFrame:
    """Erase customers from what ``p`` has stored, and report the rows of each table."""
    if customer_ids is None:
        customer_ids = p.typed("customers").filter("club_member_status = 'LEFT CLUB'")
    before = stored_rows(p)
    p.erase(customer_ids)
    after = stored_rows(p)
    rows = [(name, n, n - after[name], after[name]) for name, n in before.items()]
    return p.spark.createDataFrame(rows, "table_name string, n_before bigint, n_removed bigint, n_after bigint")


ERASE_CUSTOMERS_JOB_SQL = with_base(
    """
, gone AS (SELECT DISTINCT customer_id, customer_idx FROM customers JOIN mapping USING (customer_id) WHERE club_member_status = 'LEFT CLUB'),
lists AS (
  SELECT customer_idx, least(100, (SELECT count(DISTINCT article_id) FROM train) - count(DISTINCT article_id)) AS n
  FROM train GROUP BY customer_idx
),
stored AS (
  SELECT 'customer_id_mapping' AS table_name, customer_idx, 1 AS n FROM mapping
  UNION ALL SELECT 'customers', customer_idx, 1 FROM clean_customers
  UNION ALL SELECT 'purchases', customer_idx, 1 FROM clean
  UNION ALL SELECT 'train', customer_idx, 1 FROM train
  UNION ALL SELECT 'valid', customer_idx, 1 FROM valid
  UNION ALL SELECT 'test', customer_idx, 1 FROM test
  UNION ALL SELECT 'candidates', customer_idx, n FROM lists
)
SELECT table_name, sum(n) AS n_before, sum(CASE WHEN g.customer_idx IS NULL THEN 0 ELSE n END) AS n_removed,
       sum(CASE WHEN g.customer_idx IS NULL THEN n ELSE 0 END) AS n_after
FROM stored s LEFT JOIN gone g ON s.customer_idx = g.customer_idx GROUP BY table_name
"""
)
