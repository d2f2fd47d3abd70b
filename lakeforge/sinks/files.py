"""Writers for the bronze and silver layers.

Every writer replaces what it owns: a whole dataset (``mode('overwrite')``) or,
for landing, only the partitions of the files it lands (dynamic partition
overwrite). Spark's commit protocol makes each write all-or-nothing per job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators.cleaning import select_existing
from lakeforge.sources import paths


@contextmanager
def wide_projections(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark runs projections of many columns as several methods.

    As one method, the cleaning chain has more than the 8,000 bytes of code up to which the
    JVM compiles a method, and is interpreted. The session's own setting is put back at the end.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, 8000)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Within this block, a task reads from one file only and does not sort rows that all go to one partition.

    For writes partitioned by source file: a task then holds what one writer buffers, not all of
    its rows. Spark packs files into a task unless opening one counts as much as the most that a
    task reads, and sorts from the second partition on. The session's own settings are put back at the end.
    """
    wanted = {"spark.sql.files.openCostInBytes": spark.conf.get("spark.sql.files.maxPartitionBytes"),
              "spark.sql.maxConcurrentOutputFileWriters": 2}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def overwrite_parquet(df: DataFrame, dst: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as one Parquet dataset, replacing whatever ``dst`` held."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with wide_projections(df.sparkSession):
        w.parquet(dst)


def write_chunks(chunked: DataFrame, dst: str, parse: Callable[[DataFrame], DataFrame]) -> None:
    """Write numbered chunks as ``dst/file_name=<export>/chunk=<n>/`` datasets.

    Rows are routed by (file, chunk), so every chunk is written by exactly one
    task as one file, sorted by its position: a chunk's rows stay in file order
    and no task holds more than one chunk's worth of rows per chunk. Rows are moved
    as raw lines, which are shorter than typed rows; ``parse`` types them where they
    are written. The whole target is replaced, so a rerun with fewer chunks leaves none of the old ones.
    """
    routed = (chunked.repartition("file_name", "chunk")
              .sortWithinPartitions("file_name", "chunk", "row_in_chunk").drop("line_no", "row_in_chunk"))
    with wide_projections(chunked.sparkSession):
        parse(routed).write.mode("overwrite").partitionBy("file_name", "chunk").parquet(dst)


def read_chunks(spark: SparkSession, dst: str) -> DataFrame:
    """Read chunks written by ``write_chunks`` with their position in the chunk."""
    df = spark.read.parquet(dst)
    return df.withColumns({"chunk": F.col("chunk").cast("bigint"),
                           "row_in_chunk": (F.col("_metadata.row_index") + 1).cast("bigint")})


def chunk_stem(file_name: F.Column, chunk: F.Column) -> F.Column:
    """``<export file stem>_chunk_<n>``: the name of a bronze chunk."""
    stem = F.regexp_replace(file_name, r"\.[^./]*$", "")
    return F.concat(stem, F.lit("_chunk_"), chunk.cast("string"))


# A part with quoted line breaks is read back by one task.
ROWS_PER_EXPORT_PART = 100_000


def export_csv(spark: SparkSession, df: DataFrame, dst: str, sep: str = presets.CSV_SEPARATOR,
               encoding: str = presets.CSV_ENCODING) -> None:
    """Write ``df`` as ``sep``-separated text in ``encoding`` with one header line.

    Data parts are written in parallel without headers, each of at most
    ``ROWS_PER_EXPORT_PART`` rows; one header part is added whose name sorts first, so the folder read in name order is a single
    CSV document. Nulls, empty strings and NaN are written as empty fields;
    quotes are doubled inside quoted fields; blanks are kept. A text value
    holding a character the encoding cannot store fails the write.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and encoding.upper() in ("ISO-8859-1", "LATIN1"):
            c = F.when(C.non_latin1_present(c),
                       F.raise_error(F.concat(F.lit(f"{f.name}: character outside {encoding}: "), c))
                       ).otherwise(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    (df.select(*out).write.mode("overwrite")
       .option("sep", sep).option("header", "false").option("encoding", encoding)
       .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("lineSep", "\n").option("maxRecordsPerFile", ROWS_PER_EXPORT_PART).csv(dst))
    header = sep.join(df.columns) + "\n"
    paths.write_small_text(spark, f"{dst.rstrip('/')}/part-0-header.csv", header.encode(encoding))


def read_csv_export(spark: SparkSession, dst: str, schema: T.StructType, sep: str = presets.CSV_SEPARATOR,
                    encoding: str = presets.CSV_ENCODING) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the given schema.

    The header is a part of its own, which the file pattern leaves out. Quoted texts may
    hold line breaks, so every part is read by one task.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = (spark.read.option("sep", sep).option("header", "false").option("encoding", encoding)
          .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").option("multiLine", "true")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("pathGlobFilter", "part-[0-9][0-9]*").schema(text_schema).csv(dst))
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                       if not isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in schema.fields])


def land_file(spark: SparkSession, src: str, lake_root: str, name: str, layer: str = "bronze/csv") -> str:
    """Land one raw text file under ``<lake_root>/<layer>/<name>``, replacing it.

    The file is copied line by line by executors (raw bytes, no decoding), in
    split order, so the landed object holds the same lines in the same order.
    Returns the landed location.
    """
    dst = f"{lake_root.rstrip('/')}/{layer}/{name}"
    spark.read.option("lineSep", "\n").text(src).write.mode("overwrite").option("lineSep", "\n").text(dst)
    return dst


def land_directory(spark: SparkSession, src_dir: str, lake_root: str, layer: str = "bronze/parquet",
                   fmt: str = "parquet") -> str:
    """Land the top-level files of ``src_dir`` into ``<lake_root>/<layer>``.

    One scan reads every top-level file (subfolders are skipped) and the write
    is partitioned by ``source_file`` with dynamic partition overwrite: landing
    a file again replaces only its own partition, and other landed files stay.
    """
    files = [e.path for e in paths.list_dir(spark, src_dir) if not e.is_dir and not e.name.startswith((".", "_"))]
    dst = f"{lake_root.rstrip('/')}/{layer}"
    if not files:
        return dst
    df = spark.read.format(fmt).load(files).withColumn("source_file", paths.decoded(F.col("_metadata.file_name")))
    with one_file_per_task(spark):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("source_file").format(fmt).save(dst))
    return dst


def write_column_groups(df: DataFrame, groups: Mapping[str, Sequence[str]], dst: str,
                        partition_by: Sequence[str] = ()) -> dict[str, list[str]]:
    """Split ``df`` vertically into named groups written under ``<dst>/<group>``.

    Each group keeps its listed columns that exist, in list order, and every
    row; a group with no existing column writes nothing. Each group replaces its
    own earlier output. Returns the written groups and their columns.
    """
    written: dict[str, list[str]] = {}
    for group, cols in groups.items():
        part = select_existing(df, list(cols) + [c for c in partition_by if c not in cols])
        data_cols = [c for c in cols if c in df.columns]
        if part is None or not data_cols:
            continue
        overwrite_parquet(part, f"{dst.rstrip('/')}/{group}", partition_by)
        written[group] = data_cols
    return written


def name_chunk_outputs(spark: SparkSession, dst: str, group: str) -> None:
    """Give the outputs just written as ``<dst>/<group>/source_stem=<stem>/`` their
    final names, ``<dst>/<group>/<stem>_<group>.parquet``.

    That is a file where one task wrote the whole chunk, else a folder of its parts.
    """
    folder = f"{dst.rstrip('/')}/{group}"

    def name(entry: paths.Entry) -> None:
        final = f"{folder}/{unquote(entry.name.removeprefix('source_stem='))}_{group}.parquet"
        parts = paths.list_dir(spark, entry.path)
        if len(parts) == 1:
            paths.rename(spark, parts[0].path, final)
            paths.remove_empty_folder(spark, entry.path)
        else:
            paths.rename(spark, entry.path, final)

    paths.for_all(name, [e for e in paths.list_dir(spark, folder) if e.is_dir and e.name.startswith("source_stem=")])


def read_chunk_outputs(spark: SparkSession, dst: str, group: str, schema: T.StructType | None = None) -> DataFrame:
    """All outputs of a group, with the ``source_stem`` of each row's chunk."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    rows = (reader.schema(schema) if schema else reader).parquet(f"{dst.rstrip('/')}/{group}")
    name = rf"/([^/]+)_\Q{group}\E\.parquet(/[^/]*)?$"
    return rows.withColumn("source_stem", F.regexp_extract(paths.decoded(F.col("_metadata.file_path")), name, 1))
