"""Queries over the object-store listing of the lake.

The listing is one row per object version. Repeated listing rows (same
``object_id``) are copies and are collapsed first; "current" means the
version has not been superseded (``deleted_at`` is null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators.ordering import running_max_before
from lakeforge.sources.tables import lake_objects

LAKE_BUCKET = "exam-lake-dev"
SILVER_BASE = "silver/parquet"
BRONZE_PREFIX = "bronze/parquet/"
SILVER_GROUPS = list(presets.COLUMN_GROUPS)


def distinct_versions(listing: DataFrame) -> DataFrame:
    """Each object version once (listing rows with the same id are copies)."""
    return listing.dropDuplicates(["object_id"])


def current_objects(listing: DataFrame, wanted: Column) -> DataFrame:
    """Current versions that are ``wanted``, each once. Others leave before the shuffle."""
    return distinct_versions(listing.filter(F.col("deleted_at").isNull() & wanted))


def current_lake_objects(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every object: the current row with the largest id.

    ``max_by`` keeps one candidate per name in each task before the shuffle, so
    listing copies need no separate deduplication pass.
    """
    df = lake_objects(spark, base).filter(F.col("deleted_at").isNull())
    best = df.groupBy("bucket", "object_name").agg(
        F.max_by(F.struct("object_id", "size_bytes", "updated_at"), F.col("object_id")).alias("b"))
    return best.select("bucket", "object_name", "b.object_id", "b.size_bytes", "b.updated_at")


def late_lake_arrivals(spark: SparkSession, base: str, max_lag_hours: float = 1.0) -> DataFrame:
    """Listing rows whose event time is more than an hour behind what was already seen."""
    df = distinct_versions(lake_objects(spark, base).select("object_id", "object_name", "updated_at"))
    seen = running_max_before(df, "object_id", "updated_at", "_seen")
    lag = (F.unix_micros(F.col("_seen")) - F.unix_micros(F.col("updated_at"))) / F.lit(3_600_000_000.0)
    return seen.select("object_id", "object_name", "updated_at", lag.alias("lag_hours")).filter(
        F.col("lag_hours") > max_lag_hours)


def lake_folder_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Current objects, bytes and first/last update per bucket and folder."""
    df = current_objects(lake_objects(spark, base), ~F.col("object_name").endswith("/"))
    folder = F.regexp_extract(F.col("object_name"), r"^(.*)/[^/]*$", 1)
    return df.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )


def gold_plan(listing: DataFrame, bucket: str = LAKE_BUCKET, silver_base: str = SILVER_BASE) -> DataFrame:
    """Silver objects that a publish loads, with the table each one feeds.

    A table is a first-level folder under ``silver_base``; it loads every object
    ending in '.parquet' (case-sensitive) at any depth below it. Loose files
    directly under the base, placeholders and other files feed nothing.
    """
    prefix = silver_base.rstrip("/") + "/"
    rest = F.substring(F.col("object_name"), len(prefix) + 1, 1 << 30)
    qualifies = ((F.col("bucket") == bucket) & F.col("object_name").startswith(prefix) & F.col("object_name").endswith(".parquet")
                 & rest.contains("/"))
    return current_objects(listing, qualifies).select(
        F.substring_index(rest, "/", 1).alias("table_name"), "object_name", "size_bytes")


def gold_folder_plan(spark: SparkSession, base: str) -> DataFrame:
    """Which silver folders become gold tables and which files each table loads."""
    return gold_plan(lake_objects(spark, base))


def bronze_chunks(listing: DataFrame, bucket: str = LAKE_BUCKET,
                  prefix: str = BRONZE_PREFIX + presets.CHUNK_PREFIX) -> DataFrame:
    """Current bronze chunk objects with their stem and chunk number."""
    df = current_objects(listing, (F.col("bucket") == bucket) & F.col("object_name").startswith(prefix)
                         & F.col("object_name").endswith(".parquet"))
    stem = F.regexp_replace(F.substring_index(F.col("object_name"), "/", -1), r"\.parquet$", "")
    number = F.regexp_extract(F.substring(F.col("object_name"), len(prefix) + 1, 1 << 30), r"^(\d+)", 1)
    return df.select("object_name", stem.alias("stem"),
                     F.when(number != "", number).try_cast("bigint").alias("chunk_number"), "size_bytes")


def bronze_chunk_listing(spark: SparkSession, base: str) -> DataFrame:
    """Current bronze chunk files matching the chunk prefix."""
    return bronze_chunks(lake_objects(spark, base))


def stale_silver(listing: DataFrame, bucket: str = LAKE_BUCKET, silver_base: str = SILVER_BASE,
                 groups: list[str] = SILVER_GROUPS) -> DataFrame:
    """Silver outputs whose source bronze chunk is gone (a publish would load them)."""
    prefix = silver_base.rstrip("/") + "/"
    pattern = r"^\Q" + prefix + r"\E(" + "|".join(groups) + r")/([^/]+)_\1\.parquet$"
    outputs = current_objects(listing, (F.col("bucket") == bucket) & F.col("object_name").rlike(pattern)).select(
        "object_name",
        F.regexp_extract("object_name", pattern, 1).alias("group_name"),
        F.regexp_extract("object_name", pattern, 2).alias("source_stem"),
        "updated_at")
    stems = bronze_chunks(listing, bucket).select(F.col("stem").alias("source_stem")).distinct()
    return outputs.join(stems, "source_stem", "left_anti").select(
        "object_name", "group_name", "source_stem", "updated_at")


def stale_silver_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Silver outputs with no current bronze chunk behind them."""
    return stale_silver(lake_objects(spark, base))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over a view named ``lake_objects``; tests compare with it.

_CURRENT_SQL = """(SELECT DISTINCT ON (object_id) * FROM lake_objects WHERE deleted_at IS NULL
                  AND bucket = 'exam-lake-dev')"""

CURRENT_LAKE_OBJECTS_SQL = """
SELECT bucket, object_name, arg_max(object_id, object_id) AS object_id,
       arg_max(size_bytes, object_id) AS size_bytes, arg_max(updated_at, object_id) AS updated_at
FROM lake_objects WHERE deleted_at IS NULL GROUP BY bucket, object_name"""

LAKE_FOLDER_INVENTORY_SQL = """
SELECT bucket, CASE WHEN strpos(object_name, '/') = 0 THEN ''
                    ELSE regexp_extract(object_name, '^(.*)/[^/]*$', 1) END AS folder,
       count(*) AS objects, sum(size_bytes) AS total_bytes, min(updated_at) AS first_update,
       max(updated_at) AS last_update
FROM (SELECT DISTINCT ON (object_id) * FROM lake_objects WHERE deleted_at IS NULL)
WHERE NOT ends_with(object_name, '/') GROUP BY 1, 2"""

GOLD_FOLDER_PLAN_SQL = f"""
SELECT split_part(substr(object_name, 16), '/', 1) AS table_name, object_name, size_bytes
FROM {_CURRENT_SQL}
WHERE starts_with(object_name, 'silver/parquet/') AND ends_with(object_name, '.parquet')
  AND strpos(substr(object_name, 16), '/') > 0"""

BRONZE_CHUNK_LISTING_SQL = f"""
SELECT object_name, replace(split_part(object_name, '/', -1), '.parquet', '') AS stem,
       TRY_CAST(regexp_extract(object_name, '^bronze/parquet/MICRODADOS_2023_chunk_([0-9]+)', 1) AS BIGINT)
         AS chunk_number, size_bytes
FROM {_CURRENT_SQL}
WHERE starts_with(object_name, 'bronze/parquet/MICRODADOS_2023_chunk_') AND ends_with(object_name, '.parquet')"""

STALE_SILVER_OUTPUTS_SQL = f"""
WITH outs AS (
  SELECT object_name, regexp_extract(object_name, '^silver/parquet/([^/]+)/', 1) AS group_name,
         regexp_extract(object_name, '^silver/parquet/[^/]+/([^/]+)\\.parquet$', 1) AS file_stem, updated_at
  FROM {_CURRENT_SQL}
  WHERE regexp_full_match(object_name, 'silver/parquet/(fato_principal|itens_patrimonio)/[^/]+\\.parquet')),
named AS (
  SELECT *, left(file_stem, length(file_stem) - length(group_name) - 1) AS source_stem FROM outs
  WHERE ends_with(file_stem, '_' || group_name)),
stems AS ({BRONZE_CHUNK_LISTING_SQL})
SELECT object_name, group_name, source_stem, updated_at FROM named
WHERE source_stem NOT IN (SELECT stem FROM stems)"""

LATE_LAKE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (object_id) object_id, object_name, updated_at FROM lake_objects),
s AS (SELECT *, max(updated_at) OVER (ORDER BY object_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS seen FROM d)
SELECT object_id, object_name, updated_at,
       (epoch_us(seen) - epoch_us(updated_at)) / 3600000000.0 AS lag_hours
FROM s WHERE (epoch_us(seen) - epoch_us(updated_at)) / 3600000000.0 > 1"""
