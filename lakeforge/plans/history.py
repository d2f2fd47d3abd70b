"""What changed between one delivery, or one published version, and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.dedupe import repeated_keys
from lakeforge.operators.ordering import with_file_position, with_previous
from lakeforge.sources.scratch import materialize
from lakeforge.sources.tables import read_table, registrations


def cell_changes(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Every cell that differs from the row before it with the same ``key``.

    ``order_col`` is a unique non-negative integer. Null equals null, NaN equals NaN and
    -0.0 equals 0.0. A number fills ``old_number`` and ``new_number``, anything else
    ``old_text`` and ``new_text``. Rows without a key have no earlier copy.

    Only rows whose key repeats are looked at. Each is joined with its predecessor by
    position, so a key with many copies is spread over all tasks.
    """
    copies = materialize(rows.sparkSession, rows.join(
        repeated_keys(rows, key), F.col(f"`{key}`") == F.col("_key"), "left_semi"), "repeated-rows")
    steps = with_previous(copies.select(key, order_col), key, order_col, "_previous").filter(F.col("_previous").isNotNull())
    new = steps.select(order_col, "_previous").join(copies, order_col).alias("new")
    old = copies.withColumnRenamed(order_col, "_old_position").alias("old")
    cells = []
    for f in rows.schema.fields:
        if f.name in (key, order_col):
            continue
        before, after = F.col(f"old.`{f.name}`"), F.col(f"new.`{f.name}`")
        number = isinstance(f.dataType, T.NumericType)
        text, value = ("double", "string") if number else ("string", "double")
        filled, empty = [before.cast(text), after.cast(text)], [F.lit(None).cast(value)] * 2
        old_text, new_text, old_number, new_number = empty + filled if number else filled + empty
        cells.append(F.when(~before.eqNullSafe(after), F.struct(
            F.lit(f.name).alias("column_name"), old_text.alias("old_text"), new_text.alias("new_text"),
            old_number.alias("old_number"), new_number.alias("new_number"))))
    return (new.join(old, F.col("new._previous") == F.col("old._old_position"))
            .select(F.col(f"new.{order_col}"), F.col(f"new.`{key}`"), F.inline(F.array_compact(F.array(*cells)))))


def registration_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What every re-delivery of a registration changed, cell by cell."""
    rows = with_file_position(registrations(spark, base), "row_position")
    return cell_changes(rows, "NU_INSCRICAO", "row_position")


def schema_changes(columns: DataFrame) -> DataFrame:
    """Columns that a table's version adds, drops or gives another type than the version before.

    ``columns`` has ``table_name``, ``version_id``, ``column_name`` and ``data_type``; repeated rows
    count once. Names and types compare exactly, and a null type equals only another.
    """
    columns = materialize(columns.sparkSession, columns.select(
        "table_name", "version_id", "column_name", "data_type").distinct(), "version-columns")
    versions = columns.select("table_name", "version_id").distinct()
    steps = materialize(columns.sparkSession, with_previous(versions, "table_name", "version_id", "previous_version_id")
                        .filter(F.col("previous_version_id").isNotNull()), "version-steps")
    now = columns.withColumnRenamed("data_type", "new_type").join(steps, ["table_name", "version_id"]).withColumn("is_new", F.lit(True))
    before = (columns.withColumnsRenamed({"version_id": "previous_version_id", "data_type": "old_type"})
              .join(steps, ["table_name", "previous_version_id"]).withColumn("is_old", F.lit(True)))
    change = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "dropped").when(
        ~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
    return (now.join(before, ["table_name", "version_id", "previous_version_id", "column_name"], "full")
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .select("table_name", "version_id", "previous_version_id", "column_name", "change", "old_type", "new_type"))


def gold_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """How every published version of a gold table differs in its columns from the one before."""
    return schema_changes(read_table(spark, base, "gold_columns"))


# DuckDB SQL over views of the given tables; tests compare with it.

GOLD_SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT table_name, version_id, column_name, data_type FROM gold_columns),
v AS (SELECT table_name, version_id, lag(version_id) OVER (PARTITION BY table_name ORDER BY version_id) AS previous_version_id
      FROM (SELECT DISTINCT table_name, version_id FROM c)),
n AS (SELECT c.*, v.previous_version_id FROM c JOIN v USING (table_name, version_id) WHERE v.previous_version_id IS NOT NULL),
o AS (SELECT c.table_name, v.version_id, c.version_id AS previous_version_id, c.column_name, c.data_type
      FROM c JOIN v ON c.table_name = v.table_name AND c.version_id = v.previous_version_id)
SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.version_id, o.version_id) AS version_id,
       coalesce(n.previous_version_id, o.previous_version_id) AS previous_version_id,
       coalesce(n.column_name, o.column_name) AS column_name,
       CASE WHEN o.version_id IS NULL THEN 'added' WHEN n.version_id IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       o.data_type AS old_type, n.data_type AS new_type
FROM n FULL JOIN o ON n.table_name = o.table_name AND n.version_id = o.version_id AND n.column_name = o.column_name
WHERE o.version_id IS NULL OR n.version_id IS NULL OR o.data_type IS DISTINCT FROM n.data_type"""
