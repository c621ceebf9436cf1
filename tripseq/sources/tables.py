"""Schemas of the raw tables and schema-checked readers.

Reads never infer schemas: each table has an explicit StructType, so a file
whose columns or types differ fails at read time instead of producing a
silently different feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ACTIONS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("actionType", T.IntegerType()),
    T.StructField("actionTime", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

ORDER_LOG = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("orderTime", T.LongType()),
    T.StructField("orderType", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("split", T.StringType()),
])

USER_REVIEWS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("tags", T.StringType()),
    T.StructField("commentsKeyWords", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("split", T.StringType()),
])

FUTURE_ORDERS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("orderType", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

EXTERNAL_FEATURES = T.StructType(
    [T.StructField("unnamed_0", T.LongType()), T.StructField("userid", T.LongType())]
    + [T.StructField(f"ext_f{i}", T.DoubleType()) for i in range(8)]
    + [T.StructField("orderType", T.DoubleType())]
)

MODEL_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("orderType", T.DoubleType()),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS,
    "order_log": ORDER_LOG,
    "user_reviews": USER_REVIEWS,
    "user_profiles": USER_PROFILES,
    "future_orders": FUTURE_ORDERS,
    "external_features": EXTERNAL_FEATURES,
    "model_scores": MODEL_SCORES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
