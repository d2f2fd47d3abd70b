"""The medallion jobs: raw exports -> bronze chunks -> silver groups -> gold tables.

Each stage is a Spark job that reads what the previous one wrote and replaces
its own output, so stages can be rerun independently and a rerun leaves no
stale files behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.operators.cleaning import silver_transform
from lakeforge.sinks import catalog, files
from lakeforge.sources import exports, paths

_WIDEN = {0: T.LongType(), 1: T.DoubleType(), 2: T.StringType()}


def _rank(t: T.DataType) -> int:
    if isinstance(t, T.IntegralType):
        return 0
    if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
        return 1
    return 2


# ---------------------------------------------------------------- bronze

def convert_exports(spark: SparkSession, lines: DataFrame, schema: T.StructType | None, dst: str) -> DataFrame:
    """Typed data rows of all export lines written as one Parquet dataset (replacing
    ``dst``); returns the dataset as read back."""
    rows = exports.scan_exports(lines, schema)
    names = [c for c in rows.columns if c not in ("file_name", "line_no")]
    files.overwrite_parquet(rows.select(*[F.col(f"`{c}`") for c in names]), dst)
    return spark.read.parquet(dst)


def convert_exports_to_chunks(spark: SparkSession, lines: DataFrame, schema: T.StructType | None, dst: str,
                              rows_per_chunk: int = presets.ROWS_PER_CHUNK) -> DataFrame:
    """Export rows cut into numbered chunks of consecutive rows per file, written as
    ``dst/file_name=<export>/chunk=<n>/``; returns the chunks as read back."""
    chunked = exports.assign_chunks(exports.data_lines(lines), rows_per_chunk)
    files.write_chunks(chunked, dst, exports.row_parser(lines, schema))
    return files.read_chunks(spark, dst)


def head_export(spark: SparkSession, lines: DataFrame, schema: T.StructType | None, dst: str,
                n: int = presets.HEAD_ROWS, csv: bool = False) -> DataFrame:
    """The first ``n`` rows of every export written as a Parquet sample (and, when
    ``csv``, as a ';'-separated Latin-1 sample beside it named ``*_amostra``)."""
    head = exports.head_rows(exports.scan_exports(lines, schema), n)
    names = [c for c in head.columns if c not in ("file_name", "line_no", "row_in_file")]
    files.overwrite_parquet(head.select("file_name", "row_in_file", *[F.col(f"`{c}`") for c in names]),
                            f"{dst.rstrip('/')}/amostra.parquet")
    if csv:
        files.export_csv(spark, head.select(*[F.col(f"`{c}`") for c in names]),
                         f"{dst.rstrip('/')}/head_amostra.csv")
    return spark.read.parquet(f"{dst.rstrip('/')}/amostra.parquet")


# ---------------------------------------------------------------- bronze scans

def prefix_scan(spark: SparkSession, folder: str, prefix: str = presets.CHUNK_PREFIX,
                ext: str = "parquet") -> DataFrame | None:
    """Every entry of ``folder`` named ``<prefix>*.<ext>`` (a file or a dataset
    folder), each row tagged with ``source_stem``; None when nothing matches."""
    suffix = "." + ext
    matched = [e.path for e in paths.list_dir(spark, folder)
               if e.name.startswith(prefix) and e.name.endswith(suffix)]
    if not matched:
        return None
    df = spark.read.parquet(*matched)
    seg = "/(\\Q" + prefix + "\\E[^/]*)\\Q" + suffix + "\\E(/|$)"
    return df.withColumn("source_stem", F.regexp_extract(paths.decoded(F.col("_metadata.file_path")), seg, 1))


def read_bronze_chunks(spark: SparkSession, bronze: str) -> DataFrame:
    """Chunks written by ``convert_exports_to_chunks``, tagged with ``source_stem``."""
    df = spark.read.parquet(bronze)
    return df.withColumn("source_stem", files.chunk_stem(F.col("file_name"), F.col("chunk"))).drop(
        "file_name", "chunk")


def drift_scan(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    """Read Parquet files whose column types differ as one table.

    Files are grouped by schema (footers only). A column of one type keeps it;
    others take the widest they have (bigint < double < string). Every group is read with
    its own schema and cast, and the groups are unioned by name. The plan grows
    with the number of distinct schemas, not with the number of files.
    """
    by_schema: dict[str, tuple[T.StructType, list[str]]] = {}
    for p, s in zip(file_paths, paths.for_all(lambda path: spark.read.parquet(path).schema, file_paths)):
        by_schema.setdefault(s.json(), (s, []))[1].append(p)
    found: dict[str, list[T.DataType]] = {}
    for s, _ in by_schema.values():
        for f in s.fields:
            found.setdefault(f.name, []).append(f.dataType)
    target = {c: types[0] if all(t == types[0] for t in types) else _WIDEN[max(map(_rank, types))]
              for c, types in found.items()}
    parts = []
    for s, group in by_schema.values():
        df = spark.read.schema(s).parquet(*group)
        parts.append(df.select(*[F.col(f"`{f.name}`").cast(target[f.name]).alias(f.name)
                                 for f in s.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[F.col(f"`{c}`") for c in found])


# ---------------------------------------------------------------- silver

def silver_job(spark: SparkSession, chunks: DataFrame | None, dst: str,
               groups: Mapping[str, Sequence[str]] = presets.COLUMN_GROUPS,
               drop: Sequence[str] = presets.DROPPED_COLUMNS, order: str = "intended") -> DataFrame:
    """Clean every bronze chunk and write each column group per chunk.

    Output layout: ``<dst>/<group>/<stem>_<group>.parquet`` — one output per chunk
    and group, each group replacing its earlier output whole. Each group's write
    is one map-only job; column pruning keeps its scan to the columns it needs.
    Returns (group_name, source_stem, row_count, column_count) read back. Without
    chunks (None) nothing is written.
    """
    none = spark.createDataFrame([], "group_name string, source_stem string, row_count bigint, column_count bigint")
    if chunks is None:
        return none
    clean = silver_transform(chunks, order=order, drop=drop)
    written = files.write_column_groups(clean, groups, dst, partition_by=["source_stem"])
    parts = []
    for group, cols in written.items():
        files.name_chunk_outputs(spark, dst, group)
        back = files.read_chunk_outputs(spark, dst, group, clean.select(*cols).schema)
        parts.append(back.groupBy("source_stem").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(group).alias("group_name"), "source_stem", "row_count",
            F.lit(len(cols)).cast("bigint").alias("column_count")))
    return reduce(DataFrame.unionByName, parts) if parts else none


# ---------------------------------------------------------------- gold

def medallion(spark: SparkSession, export_path: str, lake_root: str, database: str,
              schema: T.StructType | None = None, rows_per_chunk: int = presets.ROWS_PER_CHUNK,
              groups: Mapping[str, Sequence[str]] = presets.COLUMN_GROUPS) -> list[catalog.Published]:
    """The whole flow: exports -> bronze chunks -> silver groups -> gold tables.

    Bronze chunks are written straight to the lake, silver reads them back, and
    gold publishes every silver folder; every stage replaces its own output.
    """
    root = lake_root.rstrip("/")
    lines = exports.read_export_lines(spark, export_path)
    convert_exports_to_chunks(spark, lines, schema, f"{root}/bronze/parquet", rows_per_chunk)
    silver_job(spark, read_bronze_chunks(spark, f"{root}/bronze/parquet"), f"{root}/silver/parquet", groups)
    return catalog.publish_folders(spark, f"{root}/silver/parquet", database, f"{root}/gold")
