from collections import Counter

from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators.cleaning import silver_transform
from lakeforge.sources.tables import registrations
from lakeforge.streaming import jobs
from lakeforge.streaming.jobs import silver_stream


def test_files_that_arrived_together_are_cleaned_in_one_batch(spark, data_dir, tmp_path):
    rows = registrations(spark, f"{data_dir}/sf0.001").limit(60)
    rows.repartition(3).write.parquet(f"{tmp_path}/staged")
    watch = tmp_path / "watch"
    watch.mkdir()
    files = sorted((tmp_path / "staged").glob("part-*.parquet"))
    for arrived, batches in ((files[:2], 1), (files[2:], 2), ([], 2)):
        for file in arrived:
            file.rename(watch / f"chunk_{files.index(file)}.parquet")
        silver_stream(spark, str(watch), rows.schema, f"{tmp_path}/silver", f"{tmp_path}/checkpoint")
        assert len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == batches
    for group in ("fato_principal", "itens_patrimonio"):
        found = spark.read.parquet(f"{tmp_path}/silver/{group}")
        assert found.count() == 60
        assert {r[0] for r in found.select("source_stem").distinct().collect()} == {"chunk_0", "chunk_1", "chunk_2"}


def test_batches_are_cleaned_like_tables_in_compiled_methods(spark, data_dir, tmp_path, monkeypatch):
    """Chunks with repeated rows, rows of nulls only, and no rows."""
    rows = registrations(spark, f"{data_dir}/sf0.001").limit(40).localCheckpoint()
    nulls = rows.limit(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    for n, part in enumerate([rows.union(rows.limit(5)), nulls, rows.limit(0)]):
        part.coalesce(1).write.parquet(f"{tmp_path}/staged_{n}")
        (tmp_path / "watch").mkdir(exist_ok=True)
        next((tmp_path / f"staged_{n}").glob("part-*.parquet")).rename(tmp_path / f"watch/chunk_{n}.parquet")
    limits, write = [], jobs._replace_by_source
    monkeypatch.setattr(jobs, "_replace_by_source", lambda df, *rest: (
        limits.append(int(df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit"))), write(df, *rest)))
    silver_stream(spark, str(tmp_path / "watch"), rows.schema, f"{tmp_path}/silver", f"{tmp_path}/checkpoint")
    assert limits == [8000, 8000]
    clean = silver_transform(rows.union(rows.limit(5)).union(nulls))
    for group, cols in presets.COLUMN_GROUPS.items():
        found = spark.read.parquet(f"{tmp_path}/silver/{group}")
        assert Counter(found.select(*cols).collect()) == Counter(clean.select(*cols).collect())
        assert {r[0] for r in found.select("source_stem").distinct().collect()} == {"chunk_0", "chunk_1"}


def test_dropped_columns_are_not_read(spark, data_dir, tmp_path, monkeypatch):
    rows = registrations(spark, f"{data_dir}/sf0.001").limit(5)
    rows.write.parquet(f"{tmp_path}/watch")
    seen, clean = [], jobs.silver_transform
    monkeypatch.setattr(jobs, "silver_transform", lambda df: (seen.append(df.columns), clean(df))[1])
    silver_stream(spark, f"{tmp_path}/watch", rows.schema, f"{tmp_path}/silver", f"{tmp_path}/checkpoint")
    assert seen == [[c for c in rows.columns if c not in presets.DROPPED_COLUMNS] + ["source_stem"]]
