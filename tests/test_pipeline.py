import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.plans import lake, pipeline
from lakeforge.plans.common import scratch_dir
from lakeforge.plans.upsert import compact, merge_latest, read_merged
from lakeforge.sinks import catalog, files
from lakeforge.sources import paths


def _single(spark, df, dest):
    tmp = scratch_dir(spark, "single")
    df.coalesce(1).write.parquet(tmp)
    part = [e for e in paths.list_dir(spark, tmp) if e.name.startswith("part-")][0]
    paths.rename(spark, part.path, dest)


def test_prefix_scan_skips_decoys_and_tags_stems(spark):
    root = scratch_dir(spark, "prefix")
    df = spark.range(6).withColumnRenamed("id", "k")
    _single(spark, df.filter("k < 3"), f"{root}/x_chunk_1.parquet")
    _single(spark, df.filter("k >= 3"), f"{root}/x_chunk_10.parquet")
    _single(spark, df, f"{root}/y.parquet")
    df.write.csv(f"{root}/x_chunk_2.csv")
    got = pipeline.prefix_scan(spark, root, "x_chunk_", "parquet")
    assert sorted((r.source_stem, r.k) for r in got.collect()) == \
        [("x_chunk_1", 0), ("x_chunk_1", 1), ("x_chunk_1", 2), ("x_chunk_10", 3), ("x_chunk_10", 4), ("x_chunk_10", 5)]
    assert pipeline.prefix_scan(spark, root, "nothing_", "parquet") is None


def test_drift_scan_widens_types(spark):
    root = scratch_dir(spark, "drift")
    a = spark.createDataFrame([(1, "u")], "k bigint, u string")
    b = spark.createDataFrame([(2.0, None)], "k double, u double")
    _single(spark, a, f"{root}/1.parquet")
    _single(spark, b, f"{root}/2.parquet")
    out = pipeline.drift_scan(spark, [f"{root}/1.parquet", f"{root}/2.parquet"])
    assert out.schema.simpleString() == "struct<k:double,u:string>"
    assert sorted((r.k, r.u) for r in out.collect()) == [(1.0, "u"), (2.0, None)]


def test_failed_publish_keeps_previous_table(spark):
    root = scratch_dir(spark, "publish")
    df = spark.range(5).withColumnRenamed("id", "k")
    _single(spark, df.filter("k < 3"), f"{root}/p1.parquet")
    _single(spark, df.filter("k >= 3"), f"{root}/p2.parquet")
    gold = scratch_dir(spark, "gold")
    catalog.publish_table(spark, [f"{root}/p1.parquet", f"{root}/p2.parquet"], "gold_test", "t", gold)
    assert spark.table("gold_test.t").count() == 5
    catalog.publish_table(spark, [f"{root}/p2.parquet"], "gold_test", "t", gold)
    with pytest.raises(Exception):
        catalog.publish_table(spark, [f"{root}/missing.parquet"], "gold_test", "t", gold)
    assert sorted(r.k for r in spark.table("gold_test.t").collect()) == [3, 4]


def test_publish_folders_reads_nested_parquet_only(spark):
    base = scratch_dir(spark, "silver")
    df = spark.range(4).withColumnRenamed("id", "k")
    df.withColumn("p", F.col("k") % 2).write.partitionBy("p").parquet(f"{base}/t1")
    _single(spark, df, f"{base}/t1/deep/b.parquet")
    _single(spark, df, f"{base}/t2/c.parquet")
    _single(spark, df, f"{base}/loose.parquet")
    paths.write_small_text(spark, f"{base}/t3/n.txt", b"x")
    published = catalog.publish_folders(spark, base, "gold_folders", scratch_dir(spark, "gold"))
    assert [p.table for p in published] == ["t1", "t2"]
    assert spark.table("gold_folders.t1").count() == 8
    assert spark.table("gold_folders.t2").count() == 4


def test_land_directory_is_idempotent_and_keeps_other_files(spark):
    src = scratch_dir(spark, "local")
    df = spark.range(3).withColumnRenamed("id", "k")
    _single(spark, df, f"{src}/a.parquet")
    _single(spark, df.filter("k = 0"), f"{src}/b.parquet")
    df.write.parquet(f"{src}/sub/c.parquet")
    other = scratch_dir(spark, "other")
    _single(spark, df.limit(1), f"{other}/old.parquet")
    root = scratch_dir(spark, "lake")
    files.land_directory(spark, other, root)
    files.land_directory(spark, src, root)
    dst = files.land_directory(spark, src, root)
    got = sorted((r.source_file, r.k) for r in spark.read.parquet(dst).collect())
    assert got == [("a.parquet", 0), ("a.parquet", 1), ("a.parquet", 2), ("b.parquet", 0), ("old.parquet", 0)]


def test_every_landed_file_is_written_by_tasks_of_its_own(spark):
    src, root = scratch_dir(spark, "local"), scratch_dir(spark, "lake")
    rows = {f"é {n}.parquet": [(n, None), (n, "x"), (n, "x"), (None, None)] for n in range(12)} | {"none.parquet": []}
    for name, some in rows.items():
        _single(spark, spark.createDataFrame(some, "k bigint, v string"), f"{src}/{name}")
    landed = spark.read.parquet(files.land_directory(spark, src, root))
    got = Counter((r.source_file, r.k, r.v) for r in landed.collect())
    assert got == Counter((name, *row) for name, some in rows.items() for row in some)
    tasks = {path.rsplit("/", 1)[1][:len("part-00000")] for path in landed.inputFiles()}
    assert len(tasks) == len(landed.inputFiles()) == 12


def test_landed_rows_are_not_sorted(spark):
    spark.sql(f"CREATE TABLE landed (k BIGINT, source_file STRING) USING parquet PARTITIONED BY (source_file) "
              f"LOCATION '{scratch_dir(spark, 'landed')}'")
    write, name = "EXPLAIN INSERT INTO landed SELECT id, string(id) FROM range(9)", "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    assert "Sort" in spark.sql(write).first()[0]
    with files.one_file_per_task(spark):
        assert "Sort" not in spark.sql(write).first()[0]
    assert spark.conf.get(name) == before
    spark.sql("DROP TABLE landed")


def test_chunks_are_moved_between_tasks_as_raw_lines(spark, monkeypatch):
    """Every chunk holds its rows in file order, and fields are parsed only where they are written."""
    text = [f"{k};{k * 2.5};n{k}" if k % 7 else "broken" for k in range(1, 400)]
    lines = spark.createDataFrame([("e.csv", k + 1, line) for k, line in enumerate(["A;B;C", *text])],
                                  "file_name string, line_no bigint, line string").repartition(5)
    moved, write = [], files.write_chunks
    monkeypatch.setattr(files, "write_chunks", lambda rows, *rest: (moved.append(rows.columns), write(rows, *rest)))
    back = pipeline.convert_exports_to_chunks(spark, lines, None, scratch_dir(spark, "chunks"), 100)
    got = [(r.chunk, r.A, r.B, r.C) for r in back.orderBy("chunk", "row_in_chunk").collect()]
    data = [k for k in range(1, 400) if k % 7]
    assert got == [(at // 100 + 1, k, k * 2.5, f"n{k}") for at, k in enumerate(data)]
    assert set(moved[0]) == {"file_name", "line_no", "line", "chunk", "row_in_chunk"}


def test_merge_latest_replaces_by_key_and_is_idempotent(spark):
    table = scratch_dir(spark, "table")
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (1, "a2", 3)], "key bigint, v string, pos bigint")
    second = spark.createDataFrame([(2, "b2", 4), (3, "c", 5), (3, "c2", 6)], "key bigint, v string, pos bigint")
    merge_latest(table, first, 1, "key", "pos")
    untouched = spark.read.parquet(table).inputFiles()
    merge_latest(table, second, 2, "key", "pos")
    merge_latest(table, second, 2, "key", "pos")
    assert set(untouched) < set(spark.read.parquet(table).inputFiles())
    expected = [(1, "a2"), (2, "b2"), (3, "c2")]
    assert sorted((r.key, r.v) for r in read_merged(spark, table, "key").collect()) == expected
    smaller = scratch_dir(spark, "compacted")
    compact(spark, table, "key", smaller)
    assert spark.read.parquet(smaller).count() == 3
    merge_latest(smaller, spark.createDataFrame([(1, "a3", 1)], first.schema), 3, "key", "pos")
    assert sorted((r.key, r.v) for r in read_merged(spark, smaller, "key").collect()) == [(1, "a3"), *expected[1:]]


def test_drift_scan_keeps_types_that_agree(spark):
    root = scratch_dir(spark, "agree")
    for k, extra in enumerate(["1", "'x'"]):
        _single(spark, spark.sql(f"SELECT timestamp'2024-01-01' AS t, true AS b, {extra} AS v"), f"{root}/{k}.parquet")
    out = pipeline.drift_scan(spark, [f"{root}/0.parquet", f"{root}/1.parquet"])
    assert out.schema.simpleString() == "struct<t:timestamp,b:boolean,v:string>"
    assert sorted(r.v for r in out.collect()) == ["1", "x"]


def test_silver_job_writes_one_output_per_chunk_and_group(spark, data_dir):
    reg = spark.read.parquet(os.path.join(data_dir, "sf0.001", "registrations.parquet"))
    chunks = reg.withColumn("source_stem", F.when(F.col("NU_INSCRICAO") % 2 == 0, "c_1").otherwise("c_2"))
    dst = scratch_dir(spark, "silver_job")
    summary = {(r.group_name, r.source_stem): (r.row_count, r.column_count)
               for r in pipeline.silver_job(spark, chunks, dst).collect()}
    n_even = reg.filter(F.col("NU_INSCRICAO") % 2 == 0).count()
    assert summary[("fato_principal", "c_1")] == (n_even, 41)
    assert summary[("itens_patrimonio", "c_2")] == (reg.count() - n_even, 16)
    pipeline.silver_job(spark, chunks.filter("source_stem = 'c_2'").coalesce(1), dst)
    names = [e.name for e in paths.list_dir(spark, f"{dst}/fato_principal") if not e.name.startswith("_")]
    assert names == ["c_2_fato_principal.parquet"]
    assert pipeline.silver_job(spark, None, dst).count() == 0


def test_silver_outputs_without_a_chunk_are_reported(spark, data_dir):
    reg = spark.read.parquet(os.path.join(data_dir, "sf0.001", "registrations.parquet"))
    stem = presets.CHUNK_PREFIX + "7"
    dst = scratch_dir(spark, "stale")
    pipeline.silver_job(spark, reg.coalesce(1).withColumn("source_stem", F.lit(stem)), dst)
    written = [f"{lake.SILVER_BASE.rstrip('/')}/{g}/{e.name}" for g in presets.COLUMN_GROUPS
               for e in paths.list_dir(spark, f"{dst}/{g}") if not e.name.startswith("_")]
    listing = spark.createDataFrame([(k, lake.LAKE_BUCKET, n, 1) for k, n in enumerate(written)],
                                    "object_id bigint, bucket string, object_name string, size_bytes bigint").selectExpr(
        "*", "timestamp'2024-01-01' AS updated_at", "CAST(NULL AS timestamp) AS deleted_at")
    assert {(r.group_name, r.source_stem) for r in lake.stale_silver(listing).collect()} == {
        (g, stem) for g in presets.COLUMN_GROUPS}
