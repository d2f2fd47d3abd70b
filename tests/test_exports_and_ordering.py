import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.ordering import ordinal_within, running_max_before, with_line_numbers
from lakeforge.plans import pipeline
from lakeforge.plans.common import scratch_dir
from lakeforge.sinks import files
from lakeforge.sources import exports, paths


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _export_folder(spark) -> str:
    # Made-up export lines for the test: accents, a quoted field with ';' and a
    # doubled quote, missing tokens, leading zeros, a date-like text, a blank
    # line, a repeated header, short and long lines, and CRLF line ends.
    root = scratch_dir(spark, "exports_test").replace("file:", "")
    head = "K;NAME;V;D"
    lines = [head, "1;São;NA;2023-01-01", '2;"a""b;c";;x', "007; pad ;1e3;", "", head,
             "3;x", "4;a;b;c;d", "5;Ünïcode;inf;NULL"]
    _write(f"{root}/a.csv", ("\n".join(lines) + "\n").encode("latin-1"))
    _write(f"{root}/b.csv", ("\r\n".join([head, "9;z;-1.5;<NA>"]) + "\r\n").encode("latin-1"))
    return root


def test_export_lines_are_parsed_like_the_raw_reader(spark):
    folder = _export_folder(spark)
    lines = exports.read_export_lines(spark, folder)
    schema = T.StructType([T.StructField("K", T.LongType()), T.StructField("NAME", T.StringType()),
                           T.StructField("V", T.DoubleType()), T.StructField("D", T.StringType())])
    rows = exports.scan_exports(lines, schema).orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.K, r.NAME, r.V, r.D) for r in rows]
    assert got == [
        ("a.csv", 2, 1, "São", None, "2023-01-01"),
        ("a.csv", 3, 2, 'a"b;c', None, "x"),
        ("a.csv", 4, 7, " pad ", 1000.0, None),
        ("a.csv", 9, 5, "Ünïcode", float("inf"), None),
        ("b.csv", 2, 9, "z", -1.5, None),
    ]
    bad = exports.malformed_lines(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.field_count) for r in bad] == [
        (5, "blank", 0), (6, "repeated_header", 4), (7, "too_few_fields", 2), (8, "too_many_fields", 5)]


def test_schema_inference(spark):
    folder = _export_folder(spark)
    lines = exports.read_export_lines(spark, folder)
    names = exports.header_names(lines)
    data = exports.classify_lines(lines).filter(F.col("kind") == "data")
    inferred = {r.column_name: (r.position, r.inferred_type, r.null_count)
                for r in exports.infer_types(exports.split_fields(data, names).select(*names), names).collect()}
    assert inferred == {"K": (1, "bigint", 0), "NAME": (2, "string", 0), "V": (3, "double", 2),
                        "D": (4, "string", 3)}


def test_head_and_chunks_follow_file_order(spark):
    root = scratch_dir(spark, "order_test").replace("file:", "")
    body = ["K;V"] + [f"{i};{i * 10}" for i in range(1, 121)]
    _write(f"{root}/big.csv", ("\n".join(body) + "\n").encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = exports.read_export_lines(spark, root)
        schema = T.StructType([T.StructField("K", T.LongType()), T.StructField("V", T.LongType())])
        head = exports.head_rows(exports.scan_exports(lines, schema), 10).orderBy("row_in_file").collect()
        assert [r.K for r in head] == list(range(1, 11))
        dst = scratch_dir(spark, "chunks")
        back = pipeline.convert_exports_to_chunks(spark, lines, schema, dst, 50).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by = {(r.chunk, r.row_in_chunk): r.K for r in back}
    assert len(by) == 120
    assert all(by[((k - 1) // 50 + 1, (k - 1) % 50 + 1)] == k for k in range(1, 121))


def test_line_numbers_and_ordinals_match_brute_force(spark):
    n = 5000
    pdf = pd.DataFrame({"g": [i % 3 for i in range(n)], "o": list(range(n)),
                        "v": [(i * 7919) % 1000 for i in range(n)]})
    df = spark.createDataFrame(pdf).repartition(7)
    got = {(r.g, r.o): r.k for r in ordinal_within(df, ["g"], "o", "k", bucket_width=37).collect()}
    for g in range(3):
        os_ = sorted(pdf[pdf.g == g].o)
        assert all(got[(g, o)] == i + 1 for i, o in enumerate(os_))
    rm = {r.o: r.m for r in running_max_before(df.select("o", "v"), "o", "v", "m", bucket_width=7).collect()}
    best = None
    for o in range(n):
        assert rm[o] == best
        best = pdf.v[o] if best is None else max(best, pdf.v[o])


def test_csv_export_round_trip(spark):
    # Made-up rows for the test, with accents, quotes, separators and blanks.
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DoubleType())])
    rows = [(1, 'São "x"; y', 1.5), (2, "  blank  ", float("inf")), (3, None, float("nan")), (4, "", None)]
    df = spark.createDataFrame(rows, schema)
    dst = scratch_dir(spark, "csv")
    files.export_csv(spark, df, dst)
    back = sorted(files.read_csv_export(spark, dst, schema).collect(), key=lambda r: r.a)
    assert [(r.a, r.b, r.c) for r in back] == [(1, 'São "x"; y', 1.5), (2, "  blank  ", float("inf")),
                                                (3, None, None), (4, None, None)]
    bad = spark.createDataFrame([(5, "preço €", 1.0)], schema)
    try:
        files.export_csv(spark, bad, scratch_dir(spark, "csv_bad"))
        raised = False
    except Exception:
        raised = True
    assert raised


def test_csv_export_keeps_line_breaks(spark):
    # Made-up texts with line breaks of every kind, beside quotes and separators.
    texts = ["two\nlines", "\n", 'say "x";\n\ny', "carriage\rreturn", "both\r\nends", "\r", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, t string").repartition(2)
    dst = scratch_dir(spark, "csv_breaks")
    files.export_csv(spark, df, dst)
    assert sorted(map(tuple, files.read_csv_export(spark, dst, df.schema).collect())) == list(enumerate(texts))


def test_head_takes_only_the_ranges_it_needs(spark, monkeypatch):
    monkeypatch.setattr(exports, "HEAD_RANGE", 4)
    numbers = {"a": [k for k in range(2, 60) if k % 3], "b": [40, 41, 90], "c": [3]}
    rows = spark.createDataFrame([(f, k, f"{f}{k}") for f, some in numbers.items() for k in some], "file_name string, line_no long, v string")
    for n in (0, 1, 5, 1000):
        found = sorted((r.file_name, r.row_in_file, r.v) for r in exports.head_rows(rows, n).collect())
        assert found == [(f, i, f"{f}{k}") for f, some in numbers.items() for i, k in enumerate(some[:n], 1)]


def test_export_parts_are_bounded_and_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_EXPORT_PART", 4)
    df = spark.range(10).coalesce(1).selectExpr("id", "concat('a\n', id) AS text")
    dst = scratch_dir(spark, "csv_parts")
    files.export_csv(spark, df, dst)
    parts = [e.path for e in paths.list_dir(spark, dst) if e.name.startswith("part-0000")]
    found = [[r.id for r in files.read_csv_export(spark, p, df.schema).collect()] for p in parts]
    assert found == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
    assert sorted(map(tuple, files.read_csv_export(spark, dst, df.schema).collect())) == sorted(map(tuple, df.collect()))
