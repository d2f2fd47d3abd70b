"""Publishing silver data as gold catalog tables.

A publish never overwrites a table in place (a failed ``saveAsTable`` overwrite
loses the old table). It reads the source files, writes them to a new versioned
folder, and only after that write has committed repoints the table — a catalog
view over the version — in one ``CREATE OR REPLACE VIEW``. A failed load or
write leaves the previous version readable.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeforge.sources import paths

# Holds a table's exact name (base64 of its UTF-8 bytes), which the identifier may not spell out.
NAME_PROPERTY = "published.name"


def quote(name: str) -> str:
    """Quote an identifier (backticks doubled)."""
    return "`" + name.replace("`", "``") + "`"


def table_identifier(name: str) -> str:
    """The catalog's identifier for a table of this exact name.

    The session catalog takes letters without accents, digits and '_', and reads capitals as
    small letters. A name within these limits is its own identifier; any other gets a
    readable stem and a checksum, so that names which differ only in an accent,
    a blank or a capital stay apart.
    """
    if re.fullmatch("[a-z0-9_]+", name):
        return name
    plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").lower()
    return f"{re.sub('[^a-z0-9]+', '_', plain).strip('_')}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def read_published(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The published table of exactly this name."""
    return spark.table(f"{quote(database)}.{quote(table_identifier(name))}")


def published_names(spark: SparkSession, database: str) -> list[str]:
    """Exact names of all tables published to a database, sorted."""
    views = [v["viewName"] for v in spark.sql(f"SHOW VIEWS IN {quote(database)}").collect() if not v["isTemporary"]]
    found = [spark.sql(f"SHOW TBLPROPERTIES {quote(database)}.{quote(v)} ('{NAME_PROPERTY}')").first()["value"] for v in views]
    return sorted(base64.b64decode(name).decode() for name in found)


@dataclass(frozen=True)
class Published:
    table: str
    location: str
    files: int


def publish_dataframe(spark: SparkSession, df: DataFrame, database: str, table: str, warehouse: str) -> str:
    """Write ``df`` to a new version folder and point ``database.table`` at it."""
    name, table = base64.b64encode(table.encode()).decode(), table_identifier(table)
    version = f"{warehouse.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{quote(table)} "
              f"TBLPROPERTIES ('{NAME_PROPERTY}' = '{name}') AS SELECT * FROM parquet.{quote(version)}")
    return version


def publish_table(spark: SparkSession, files: Sequence[str], database: str, table: str,
                  warehouse: str) -> Published:
    """Load Parquet ``files`` as one table (UNION ALL, no deduplication), replacing
    its rows and schema. A missing file fails the load before anything changes."""
    if not files:
        raise ValueError(f"no files to publish for {table}")
    df = spark.read.option("mergeSchema", "true").parquet(*files)
    return Published(table, publish_dataframe(spark, df, database, table, warehouse), len(files))


def folder_tables(spark: SparkSession, silver_base: str, suffix: str = ".parquet") -> list[tuple[str, str]]:
    """First-level folders of ``silver_base`` holding a ``suffix`` file at any depth,
    as (table name, folder path), in name order."""
    return [(e.name, e.path) for e in paths.list_dir(spark, silver_base)
            if e.is_dir and not e.name.startswith(("_", ".")) and paths.has_files(spark, e.path, suffix)]


def read_folder(spark: SparkSession, folder: str, suffix: str = ".parquet") -> DataFrame:
    """Every ``*suffix`` file at any depth below ``folder`` as one table."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
            .option("mergeSchema", "true").parquet(folder))


def publish_folders(spark: SparkSession, silver_base: str, database: str, warehouse: str,
                    suffix: str = ".parquet") -> list[Published]:
    """Publish each first-level folder of ``silver_base`` as a table named after it.

    Folders are taken in name order; each table is the UNION ALL of every
    ``*suffix`` file at any depth below its folder (partition directories are
    read as plain folders, so only data columns are published). Loose files
    under the base and non-Parquet files are ignored. Columns of all files are
    kept. ``read_published`` finds a table by its folder's exact name.
    """
    out = []
    for name, folder in folder_tables(spark, silver_base, suffix):
        df = read_folder(spark, folder, suffix)
        files = len(df.inputFiles())
        out.append(Published(name, publish_dataframe(spark, df, database, name, warehouse), files))
    return out
