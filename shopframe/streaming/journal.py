"""The order event feed as Structured Streaming jobs.

``ingest_journal`` appends the feed to the journal table exactly once per
event id. The journal itself is the record of ids already taken: each
micro-batch is de-duplicated, anti-joined against the journal batches
written before it, and written to its own ``batch=<id>`` folder with
overwrite. Within it, rows lie in a folder per span of ids, so that a later
batch reads only the spans that its own ids fall in. A batch replayed after a
failure overwrites its own folder, and the checkpoint resumes the source where
it stopped, so no event is lost or repeated and no in-memory state grows with
the number of ids.

``accepted_counts`` keeps per-order running counts of accepted events with
Spark's streaming state (de-duplication by id, then a grouped aggregate), held
in RocksDB. Each batch writes only the orders it changed; the checkpoint
carries the state across restarts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import ip, text
from shopframe.functions import json as js
from shopframe.session import configure, lasting_dir
from shopframe.sources.tables import RAW_SCHEMAS

EVENTS = "store_order_events"
FILE_SCHEMA = "path string, size bigint, modified bigint"
ACCEPTED_TYPES = ("paid", "access_granted")
#: A batch takes files of about this size together.
BATCH_BYTES = 64 * 2**30
#: So many successive event ids share a folder of the journal.
IDS_PER_SPAN = 10_000_000
JOURNAL_SCHEMA = "id bigint, order_id bigint, event_type string, source_ip binary, payload string, created_at timestamp"
COUNTS_SCHEMA = "order_id bigint, accepted_events bigint, first_accepted_at timestamp, last_accepted_at timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def event_feed(spark: SparkSession, folder: str, glob: str = f"{EVENTS}.parque[t]", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The event table of ``folder`` as a stream, with the declared schema.

    The pattern ``glob`` matches one table file, or a folder whose part files are all read. It has to be
    a pattern: a stream takes a plain path for a folder.
    """
    configure(spark)
    return (
        spark.readStream.schema(RAW_SCHEMAS[EVENTS])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{glob}")
    )


def has_batches(spark: SparkSession, path: str) -> bool:
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(fs_path) and len(fs.listStatus(fs_path)) > 0


def ingest_journal(spark: SparkSession, feed: DataFrame, state_dir: str) -> DataFrame:
    """Run the feed to completion into ``<state_dir>/journal``; returns the journal table.

    Rerunning with the same ``state_dir`` resumes after the last committed batch.
    """
    journal, quarantine = f"{state_dir}/journal", f"{state_dir}/quarantine"
    written = f"{JOURNAL_SCHEMA}, batch bigint, span bigint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["id"]).withColumn("_ok", js.is_clean_object(F.col("payload"))).persist()
        good = once.filter("_ok").drop("_ok").withColumn("span", F.floor(F.col("id") / IDS_PER_SPAN))
        if has_batches(spark, journal):
            spans = [r.span for r in good.select("span").distinct().collect()]
            earlier = spark.read.schema(written).parquet(journal).filter((F.col("batch") < batch_id) & F.col("span").isin(spans))
            good = good.join(earlier.select("id"), "id", "left_anti")
        packed = ip.with_packed(good, "source_ip", "_packed").withColumn("source_ip", F.col("_packed"))
        # Tasks that each write one range of ids write to few folders.
        packed.select("id", "order_id", "event_type", "source_ip", "payload", "created_at", "span").repartitionByRange(
            "id").write.mode("overwrite").partitionBy("span").parquet(f"{journal}/batch={batch_id}")
        once.filter(~F.col("_ok")).select(
            F.lit(EVENTS).alias("table"), "id", F.lit("check:payload").alias("rule")
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        once.unpersist()

    query = (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not has_batches(spark, journal):
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return spark.read.schema(written).parquet(journal).drop("batch", "span")


def run_changes(spark: SparkSession, groups: DataFrame, write: Callable[[DataFrame, int], None], state_dir: str) -> None:
    """Run a grouped stream to completion and hand ``write`` the groups that each batch changed; all groups stay in RocksDB."""
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, provider)


def accepted_counts(spark: SparkSession, feed: DataFrame, state_dir: str) -> DataFrame:
    """Run the feed to completion, keeping per-order accepted-event counts; returns the final table."""
    accepted = feed.filter(text.is_in("event_type", ACCEPTED_TYPES)).dropDuplicates(["id"])
    counts = accepted.groupBy("order_id").agg(
        F.count("*").alias("accepted_events"),
        F.min("created_at").alias("first_accepted_at"),
        F.max("created_at").alias("last_accepted_at"),
    )
    table = f"{state_dir}/changed_counts"

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_changes(spark, counts, write_changes, state_dir)
    if not has_batches(spark, table):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    # A count never falls and the times only spread, so an order's latest row is the extreme of all its rows.
    return spark.read.schema(COUNTS_SCHEMA).parquet(table).groupBy("order_id").agg(
        F.max("accepted_events").alias("accepted_events"),
        F.min("first_accepted_at").alias("first_accepted_at"),
        F.max("last_accepted_at").alias("last_accepted_at"),
    )


def _feed_files(spark: SparkSession, folder: str) -> set[tuple[str, int, int]]:
    """Path, size and modification time of each file that the event table of ``folder`` consists of."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{EVENTS}.parquet")
    found, files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), set()
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return files


def _note_files(spark: SparkSession, state_dir: str, files: set[tuple[str, int, int]]) -> None:
    if files:
        spark.createDataFrame(sorted(files), FILE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/files")


def run_feed(spark: SparkSession, job: str, data_dir: str, run: Callable[[SparkSession, DataFrame, str], DataFrame]) -> DataFrame:
    """``run`` over the event table of ``data_dir``, resuming the last run if files were only added since.

    A file stream never reads a path twice. So once a file that was read has changed or gone, the table is
    read anew into a new state folder.
    """
    base = lasting_dir(spark, job, data_dir)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/*/files/_SUCCESS")
    states = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    state_dir = max((s.getPath().getParent().getParent().toString() for s in states), default=None)
    files = _feed_files(spark, data_dir)
    known = {tuple(r) for r in spark.read.schema(FILE_SCHEMA).parquet(f"{state_dir}/files").collect()} if state_dir else set()
    if state_dir is None or not known <= files:
        state_dir, known = f"{base}/{time.time_ns():020d}", set()
    _note_files(spark, state_dir, files - known)
    result = run(spark, event_feed(spark, data_dir), state_dir)
    # Files that came after the first look may have been read too.
    paths = {path for path, _, _ in files}
    _note_files(spark, state_dir, {f for f in _feed_files(spark, data_dir) if f[0] not in paths})
    return result


# Jobs over a data folder --------------------------------------------------------------


def event_journal_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event table into its journal, once per event id; a later run goes on with new files."""
    return run_feed(spark, "event_journal_by_span", data_dir, ingest_journal)


def accepted_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event table into per-order accepted-event counts; a later run goes on with new files."""
    return run_feed(spark, "changed_event_counts", data_dir, accepted_counts)
