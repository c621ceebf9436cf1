"""The raw tables as headered CSV files, one for train users and one for test users."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripseq.sources.exchange import union_split_tables
from tripseq.sources.tables import SCHEMAS

CSV_TABLES = ("user_actions", "order_log", "user_reviews", "user_profiles", "future_orders")

#: Quotes are doubled inside quoted text, line breaks and outer blanks belong to the text, and only
#: an unquoted empty field is NULL.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

def csv_path(folder: str, table: str, split: str) -> str:
    return f"{folder.rstrip('/')}/{table}_{split}.csv"


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Train and test rows of one table, with its declared types and the split of the file.

    Each path is one CSV file or a folder of them. Text may hold line breaks, so a file with text columns is read by one
    task; other files are split among many.
    """
    schema = StructType([field for field in SCHEMAS[table] if field.name != "split"])
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    # Spark takes quoted empty text for NULL unless another value stands for it: one that no text can hold by chance.
    empty = uuid.uuid4().hex
    reader = spark.read.options(**CSV_FORMAT, emptyValue=empty, multiLine=bool(texts), enforceSchema=False).schema(schema)
    train, test = (reader.csv(csv_path(folder, table, split)) for split in ("train", "test"))
    given = {name: F.when(F.col(name) == empty, "").otherwise(F.col(name)) for name in texts}
    rows = union_split_tables(train, test)
    return rows.withColumns(given) if given else rows


def read_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the five raw tables: source (the table's name), split, and every column of any of them."""
    tables = []
    for name in CSV_TABLES:
        table = read_csv_table(spark, folder, name)
        tables.append(table.select(F.lit(name).alias("source"), "split", *[c for c in table.columns if c != "split"]))
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), tables)
