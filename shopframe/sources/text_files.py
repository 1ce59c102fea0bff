"""Headerless ``email,city`` user files read as text, and their parsing.

Files are read line by line with ``\\n`` as the only separator, so a carriage
return before the line end stays in the line and is removed by the cleaning
step. There is no quoting: quotes are ordinary characters and every comma
separates fields. ``\\N`` marks a NULL city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "\\N"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line) for every line of the given text files or folders."""
    return (
        spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(paths)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )


def write_lines(lines: DataFrame, path: str) -> str:
    """Write (file_name, line) rows as text files below ``path``, one folder per file name."""
    lines.select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(path)
    return path


def read_named_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of files written by ``write_lines``; a name of digits stays text."""
    files = spark.read.schema("line string, file_name string").option("lineSep", "\n").option("encoding", "UTF-8")
    return files.text(path).select("file_name", "line")


def target_table(file_name: Column) -> Column:
    """The table a file loads into: its name up to the first '.'."""
    return F.substring_index(file_name, ".", 1)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add email (field 1) and raw city (field 2, NULL without a comma); further fields are ignored."""
    fields = F.split(F.col("line"), ",", -1)
    return lines.withColumn("email", fields[0]).withColumn(
        "city", F.when(F.size(fields) > 1, fields[1])
    )


def clean_city(city: Column) -> Column:
    """Trailing carriage returns removed, then the NULL mark turned into NULL ('' stays '')."""
    trimmed = F.regexp_replace(city, "\r+$", "")
    return F.when(trimmed != F.lit(NULL_MARK), trimmed)


def user_rows(lines: DataFrame) -> DataFrame:
    """Typed user rows (email, city) of raw lines, cleaned in one pass."""
    return split_fields(lines).withColumn("city", clean_city(F.col("city")))
