"""Bulk loads of user CSV files and matching imported users to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import text
from shopframe.operators.tables import update_where
from shopframe.session import fresh_dir
from shopframe.sources.sinks import folder_key, publish, read_published
from shopframe.sources import text_files as tf
from shopframe.sources.tables import Shop

USERS_TABLE = "load_data_users"


def load_users(lines: DataFrame, table: str = USERS_TABLE, key: str = "any") -> DataFrame:
    """Load the (file_name, line) rows of files named ``<table>.*`` as (email, city) into that table.

    Returns the written table, the new version that ``newest_version`` finds under the table's name and ``key``.
    """
    spark = lines.sparkSession
    users = tf.user_rows(lines.filter(tf.target_table(F.col("file_name")) == table)).select("email", "city")
    return read_published(spark, publish(spark, table, {table: users}, key)[table])


def import_by_file(lines: DataFrame) -> DataFrame:
    """Route every file to the table named after it, load raw fields, then clean city as an update.

    Each target table is its own folder (``target_table=<name>``). The
    cleaning pass reads what was loaded and writes the next version, as the
    import tool's load followed by a separate UPDATE did.
    """
    spark = lines.sparkSession
    base = fresh_dir(spark, "import_csv_by_file")
    raw = tf.split_fields(lines).select(
        tf.target_table(F.col("file_name")).alias("target_table"), "email", "city"
    )
    raw.write.partitionBy("target_table").parquet(f"{base}/loaded")
    loaded = spark.read.schema(raw.schema).parquet(f"{base}/loaded")
    cleaned = update_where(loaded, F.lit(True), {"city": tf.clean_city(F.col("city"))})
    cleaned.write.partitionBy("target_table").parquet(f"{base}/cleaned")
    return spark.read.schema(raw.schema).parquet(f"{base}/cleaned").select("target_table", "email", "city")


def imported_users(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, target_table, email, city) of staged CSV lines."""
    return tf.user_rows(lines).select(
        "file_name", "line_no", tf.target_table(F.col("file_name")).alias("target_table"), "email", "city"
    )


def match_users(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Imported rows paired with every customer whose email is equal under the shop collation."""
    users = imported_users(lines).filter(F.col("email").isNotNull()).withColumn("_key", text.ci_ai("email"))
    known = customers.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("customer_id"), text.ci_ai("email").alias("_key")
    )
    return users.join(known, "_key").select("file_name", "line_no", "email", "customer_id")


# Jobs over a data folder --------------------------------------------------------------


def _user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the user files, written as text files in the shared folder and read from there."""
    return tf.read_named_lines(spark, tf.write_lines(Shop(spark, data_dir).csv_lines, fresh_dir(spark, "user_files")))


def load_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table loaded from its CSV files."""
    return load_users(_user_files(spark, data_dir), key=folder_key(data_dir))


def import_csv_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user CSV file imported into the table that it is named after."""
    return import_by_file(_user_files(spark, data_dir))


def match_imported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged user CSV lines matched to customers by email."""
    shop = Shop(spark, data_dir)
    return match_users(shop.csv_lines, shop.customers)
