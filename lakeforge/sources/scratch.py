"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the shared checkpoint directory.

    The location is read from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint dir), which a cluster sets to shared storage. Only a local-mode
    session without one gets a fresh temporary checkpoint directory of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job scratch space")
        base = tempfile.mkdtemp(prefix="lakeforge-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh scratch table and read it back.

    Used where several later steps would otherwise each recompute an expensive
    input: the written table cuts the lineage and survives executor loss. Spark
    also knows its size in bytes, and so broadcasts it in a join only if it is small.
    """
    dst = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
