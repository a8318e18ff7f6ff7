"""Raw input tables and their declared column types.

Raw tables are read by column *name* and cast to the declared type, so a
file whose columns come in another order still loads correctly, and a
missing declared column is an analysis error rather than a silent
mislabelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the product catalogue, in file order.
ARTICLE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("article_id", T.IntegerType()),
    ("product_code", T.IntegerType()),
    ("prod_name", T.StringType()),
    ("product_type_no", T.IntegerType()),
    ("product_type_name", T.StringType()),
    ("product_group_name", T.StringType()),
    ("graphical_appearance_no", T.IntegerType()),
    ("graphical_appearance_name", T.StringType()),
    ("colour_group_code", T.IntegerType()),
    ("colour_group_name", T.StringType()),
    ("perceived_colour_value_id", T.IntegerType()),
    ("perceived_colour_value_name", T.StringType()),
    ("perceived_colour_master_id", T.IntegerType()),
    ("perceived_colour_master_name", T.StringType()),
    ("department_no", T.IntegerType()),
    ("department_name", T.StringType()),
    ("index_code", T.StringType()),
    ("index_name", T.StringType()),
    ("index_group_no", T.IntegerType()),
    ("index_group_name", T.StringType()),
    ("section_no", T.IntegerType()),
    ("section_name", T.StringType()),
    ("garment_group_no", T.IntegerType()),
    ("garment_group_name", T.StringType()),
    ("detail_desc", T.StringType()),
]

# Declared types of the raw customer register.
CUSTOMER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("FN", T.FloatType()),
    ("Active", T.FloatType()),
    ("club_member_status", T.StringType()),
    ("fashion_news_frequency", T.StringType()),
    ("age", T.FloatType()),
    ("postal_code", T.StringType()),
]

# Declared types of the raw purchase log; the sale day stays text until parsed.
PURCHASE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("t_dat", T.StringType()),
    ("customer_id", T.StringType()),
    ("article_id", T.IntegerType()),
    ("price", T.FloatType()),
    ("sales_channel_id", T.ByteType()),
]

# Declared types of a batch of recommendation requests.
REQUEST_COLUMNS: list[tuple[str, T.DataType]] = [
    ("request_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("top_k", T.IntegerType()),
    ("requested_at", T.TimestampType()),
]

DECLARED = {
    "articles": ARTICLE_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "purchases": PURCHASE_COLUMNS,
    "recommend_requests": REQUEST_COLUMNS,
}


def schema_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def cast_by_name(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select the declared columns by name, each cast to its declared type."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table as stored, no casts."""
    return spark.read.parquet(table_path(data_dir, name))


def read_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with its declared column types, matched by name."""
    return cast_by_name(read_raw(spark, data_dir, name), DECLARED[name])


def read_purchases_text(spark: SparkSession, path: str) -> DataFrame:
    """Delimited purchase text with a header, every column kept as text."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in PURCHASE_COLUMNS])
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def read_text_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with a header, column types guessed from the content."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
