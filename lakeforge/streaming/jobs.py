"""Structured Streaming jobs of the lake.

Every job reads new files from a watched folder, keeps its progress (and any
state) in a checkpoint, and can be stopped and restarted at any point: the
checkpoint records which files each micro-batch took, and the sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that replace what a
replayed batch wrote (dynamic partition overwrite keyed by source file), so no
file is lost or counted twice.

``run`` drives a job with the available-now trigger: it processes everything
that has arrived and stops, which is how a scheduler runs these jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from lakeforge import presets
from lakeforge.operators.cleaning import drop_columns, silver_transform
from lakeforge.operators.ordering import with_line_numbers
from lakeforge.sinks.files import wide_projections
from lakeforge.sources import exports
from lakeforge.sources.paths import decoded
from lakeforge.sources.scratch import materialize


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop (resumes from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Within this block, new streams keep their state in RocksDB, of which an executor holds a fixed amount in memory.

    Spark's default store holds every key on the heap. A stream that is restarted stays with the
    store of its checkpoint. The session's own settings are put back at the end.
    """
    store = "spark.sql.streaming.stateStore"
    wanted = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{store}.rocksdb.boundedMemoryUsage": "true"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# ---------------------------------------------------------------- lake arrivals

def lake_arrivals(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                  lateness: str = "96 hours", window: str = "1 hour") -> None:
    """Hourly counts and bytes of new objects per bucket and layer.

    Event time is ``updated_at`` with a watermark of ``lateness``; listing copies
    (same object id) are dropped within the watermark, so their state is bounded.
    Windows are appended once the watermark closes them.
    """
    listing = spark.readStream.schema(schema).parquet(source)
    counts = (listing.withWatermark("updated_at", lateness)
              .dropDuplicatesWithinWatermark(["object_id"])
              .groupBy(F.window("updated_at", window).alias("window"), "bucket",
                       F.substring_index("object_name", "/", 1).alias("layer"))
              .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))
    out = counts.select(F.col("window.start").alias("window_start"), "bucket", "layer", "objects", "bytes")
    run(out.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)


def lake_arrivals_result(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Closed windows from the sink plus windows still open in the checkpoint's state."""
    closed = spark.read.parquet(sink)
    state = spark.read.format("statestore").load(checkpoint)
    key = state.schema["key"].dataType
    if "window" not in key.fieldNames():
        raise ValueError(f"the state in {checkpoint} has no windows, only {key.fieldNames()}")
    return closed.unionByName(state.select(
        F.col("key.window.start").alias("window_start"), F.col("key.bucket").alias("bucket"),
        F.col("key").getField(key.fieldNames()[2]).alias("layer"),
        F.col("value.count").alias("objects"), F.col("value.sum").alias("bytes")))


# ---------------------------------------------------------------- registrations

def dedupe_registrations_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                                checkpoint: str, key: str = "NU_INSCRICAO") -> None:
    """Drop repeated registration numbers from a stream, keeping the first copy.

    The seen keys live in the checkpointed state store, on disk, so their number is not
    bound by memory; a restart resumes with them, so no key is emitted twice.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    with state_on_disk(spark):
        run(stream.dropDuplicates([key]).writeStream.outputMode("append").format("parquet").option("path", sink),
            checkpoint)


# ---------------------------------------------------------------- silver

def _replace_by_source(df: DataFrame, dst: str, partition: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition).parquet(dst))


def silver_stream(spark: SparkSession, watch: str, schema: T.StructType, silver: str, checkpoint: str,
                  groups: dict[str, list[str]] = presets.COLUMN_GROUPS, files_per_batch: int = 1000) -> None:
    """Clean bronze chunk files as they arrive and write both silver groups.

    Each micro-batch takes all new files, up to ``files_per_batch``; every group is written partitioned by
    the chunk's stem with dynamic overwrite, so a batch replayed after a failure
    rewrites exactly its own chunks.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(watch)
              .withColumn("source_stem", F.regexp_replace(decoded(F.col("_metadata.file_name")), r"\.parquet$", "")))
    # Every group's write reads all columns of the batch, so those that cleaning drops are left out of the scan.
    stream = drop_columns(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = silver_transform(batch)
        with wide_projections(batch.sparkSession):
            for group, cols in groups.items():
                keep = [c for c in cols if c in clean.columns]
                if keep:
                    _replace_by_source(clean.select(*keep, "source_stem"), f"{silver}/{group}", "source_stem")

    run(stream.writeStream.foreachBatch(write_batch), checkpoint)


# ---------------------------------------------------------------- raw exports

def exports_stream(spark: SparkSession, landing: str, bronze: str, quarantine: str, checkpoint: str,
                   schema: T.StructType | None = None, encoding: str = presets.CSV_ENCODING) -> None:
    """Convert export files to bronze as they arrive in ``landing``.

    A file arrives whole in one micro-batch; its lines are numbered, split into
    data rows (typed, written to ``bronze``) and malformed lines (written
    untouched to ``quarantine``), both partitioned by file name with dynamic
    overwrite so a replayed batch replaces its own files' output.
    """
    stream = spark.readStream.option("lineSep", "\n").text(landing).select(
        F.col("value"), decoded(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scanned = batch.select(
            F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), r"\r\z", "").alias("line"),
            "file_name", "_path",
            F.lpad(F.col("_block").cast("string"), 20, "0").alias("_split"),
            F.monotonically_increasing_id().alias("_seq"))
        numbered = with_line_numbers(scanned, "_path", "_split", "_seq", "line_no")
        lines = materialize(batch.sparkSession, numbered.select("file_name", "line_no", "line"), "stream-lines")
        rows = exports.scan_exports(lines, schema)
        _replace_by_source(rows, bronze, "file_name")
        bad = exports.malformed_lines(lines)
        _replace_by_source(bad, quarantine, "file_name")

    run(stream.writeStream.foreachBatch(write_batch), checkpoint)

