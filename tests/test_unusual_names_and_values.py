"""Names with blanks and accents, drifting columns, and values that look like something else."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.ordering import running_max_before
from lakeforge.plans import pipeline, quality
from lakeforge.sinks import catalog, files
from lakeforge.sources import exports


def test_csv_read_back_keeps_a_row_that_looks_like_the_header(spark, tmp_path):
    df = spark.createDataFrame([("name", "1"), ("x", "2")], "name string, n string")
    files.export_csv(spark, df, str(tmp_path / "out"))
    back = files.read_csv_export(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == [("name", "1"), ("x", "2")]


def test_tables_keep_the_exact_names_of_their_folders(spark, tmp_path):
    names = ["São", "Sao", "sao", "Região Sul", "Regiao Sul", "Centro-Oeste", "it's", "plain_1"]
    for rows, folder in enumerate(names, 1):
        spark.range(rows).write.parquet(str(tmp_path / "silver" / folder))
    for _ in range(2):
        published = catalog.publish_folders(spark, str(tmp_path / "silver"), "exact_names", str(tmp_path / "gold"))
        assert sorted(p.table for p in published) == sorted(names) == catalog.published_names(spark, "exact_names")
    assert [catalog.read_published(spark, "exact_names", n).count() for n in names] == list(range(1, len(names) + 1))
    assert catalog.table_identifier("plain_1") == "plain_1"


def test_publish_keeps_the_columns_of_all_files(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "a"))
    spark.range(1).withColumn("b", F.lit("x")).write.parquet(str(tmp_path / "b"))
    done = catalog.publish_table(spark, [str(tmp_path / "a"), str(tmp_path / "b")], "drift", "t", str(tmp_path / "w"))
    assert sorted(map(str, spark.read.parquet(done.location).collect())) == [
        "Row(id=0, b='x')", "Row(id=0, b=None)", "Row(id=1, b=None)"]


def test_names_with_blanks(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "meu arquivo+1.csv").write_text("NOME DO ALUNO;N\nana;1\n", encoding="latin-1")
    lines = exports.read_export_lines(spark, str(tmp_path / "raw"))
    assert {r.file_name for r in lines.collect()} == {"meu arquivo+1.csv"}
    parsed = exports.split_fields(lines.filter("line_no > 1"), exports.header_names(lines))
    assert [r["NOME DO ALUNO"] for r in parsed.collect()] == ["ana"]
    spark.range(1).write.parquet(str(tmp_path / "lake" / "my chunk_1.parquet"))
    assert pipeline.prefix_scan(spark, str(tmp_path / "lake"), "my chunk").first().source_stem == "my chunk_1"


def test_running_maximum_over_many_rows(spark):
    df = spark.range(300_000).select("id", F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"), F.lit("x").alias("other"))
    rows = running_max_before(df, "id", "v", "m").orderBy("id").toPandas()
    assert (rows.m[1:].to_numpy() == rows.v.cummax()[:-1].to_numpy()).all() and rows.m.isna().sum() == 1


def test_profile_counts_negative_zero_as_zero(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.LongType())])
    spark.createDataFrame([(0.0, 1), (-0.0, 1), (None, 2)], schema).write.parquet(str(tmp_path / "registrations.parquet"))
    found = {r.column_name: (r.distinct_count, r.null_count) for r in quality.column_profile(spark, str(tmp_path)).collect()}
    assert found == {"a": (1, 1), "b": (2, 0)}
