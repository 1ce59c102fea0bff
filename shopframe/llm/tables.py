"""Reading the corpus tables and handing their rows to Python in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows that one Arrow batch holds at most, so that a worker holds a few MB of text at a time.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send Python no more than ``BATCH_ROWS`` rows at once; the session's default of 10,000 suits short rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<table>.parquet``, a file or a folder of part files."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it returns the new columns by name."""
    bound_batches(df.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays([c if isinstance(c := columns[n], pa.Array) else pa.array(c) for n in names], names)

    return df.mapInArrow(run, schema)
