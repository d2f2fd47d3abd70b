import os

from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators.cleaning import silver_transform
from lakeforge.plans import exam_years
from lakeforge.plans.common import FACT_COLUMNS
from lakeforge.sources.tables import registrations

MISSING = "NA"


def export(rows, names, extra=()):
    """Lines of an export of the given columns, with made-up lines that hold no data row."""
    head = ";".join([*names, *extra])
    body = [";".join([MISSING if r[n] is None else str(r[n]) for n in names] + ["x"] * len(extra)) for r in rows]
    return [head, body[0], "", body[1] + ";9", *body[2:], head, body[0].rsplit(";", 1)[0], body[3]]


def stage(spark, exports):
    lines = [(name, i, line) for name, lines in exports.items() for i, line in enumerate(lines, 1)]
    return exam_years.stage_exports(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"))


def load(spark, staged, schema, path):
    return exam_years.load_fact_table(spark, staged, schema, f"{path}/fact", f"{path}/bad")


def cells(df, name):
    return sorted(map(str, df.filter(F.col("file_name") == name).drop("file_name").collect()))


def test_files_follow_their_own_headers(spark, data_dir, tmp_path):
    table = registrations(spark, os.path.join(data_dir, "odd"))
    quoted = F.concat_ws("", *[f.name for f in table.schema.fields if f.dataType.simpleString() == "string"])
    rows = table.filter(~quoted.rlike('[;"]')).limit(60).collect()
    schema, names = table.schema, table.columns
    shuffled = names[::-1]
    without = [n for n in names if n not in ("Q006", "TP_ESTADO_CIVIL", "Q010")]
    staged = stage(spark, {"a.csv": export(rows, names), "b.csv": export(rows, shuffled, ["NOTA ANTERIOR", "Q006 "]),
                           "c.csv": export(rows, without), "empty.csv": [";".join(names)]})
    fact = load(spark, staged, schema, tmp_path)
    assert fact.columns == ["file_name", *FACT_COLUMNS]
    assert cells(fact, "a.csv") == cells(fact, "b.csv")

    given = spark.createDataFrame([rows[0], *rows[2:], rows[3]], schema)
    missing = list(presets.MISSING_TOKENS)
    text = {f.name: F.when(~F.col(f.name).isin(missing), F.col(f.name)) for f in schema.fields if f.dataType.simpleString() == "string"}
    clean = silver_transform(given.withColumns(text)).select(*FACT_COLUMNS)
    assert cells(fact, "a.csv") == sorted(map(str, clean.collect()))

    c = fact.filter("file_name = 'c.csv'")
    assert c.filter("Q006 IS NOT NULL OR TP_ESTADO_CIVIL IS NOT NULL OR CAPITAL_ECONOMICO IS NULL").count() == 0
    assets = [a for a in presets.SCORED_ASSETS if a != "Q010"]
    owned = [float(sum(r[a] in presets.OWNED_ANSWERS for a in assets)) for r in [rows[0], *rows[2:], rows[3]]]
    assert sorted(r.CAPITAL_ECONOMICO for r in c.collect()) == sorted(owned)
    alone = load(spark, stage(spark, {"c.csv": export(rows, without)}), schema, tmp_path / "alone")
    assert cells(alone, "c.csv") == cells(fact, "c.csv")

    bad = spark.read.parquet(f"{tmp_path}/bad").groupBy("file_name", "reason").count().collect()
    assert {(r.file_name, r.reason): r["count"] for r in bad} == {
        (f, reason): 1 for f in ("a.csv", "b.csv", "c.csv") for reason in exam_years.REASONS}


def test_report_adds_up(spark):
    staged = stage(spark, {"a.csv": ["K;V;á b", "1;2;3", "1;2;3", "", "1", "1;2;3;4", "K;V;á b"], "b.csv": ['v;"K";K'], "c.csv": ["V;K", ""]})
    report = {r.file_name: r for r in exam_years.load_report(spark, staged, ["K", "V", "Z"]).collect()}
    assert set(report) == {"a.csv", "b.csv", "c.csv"}
    a = report["a.csv"]
    assert (a.lines, a.data_rows, a.blank, a.repeated_header, a.too_few_fields, a.too_many_fields) == (6, 2, 1, 1, 1, 1)
    assert all(r.lines == sum(r[k] for k in ("data_rows", *exam_years.REASONS)) for r in report.values())
    assert (a.missing_columns, a.extra_columns) == (["Z"], ["á b"])
    assert (report["b.csv"].missing_columns, report["b.csv"].extra_columns) == (["V", "Z"], ["v"])
    assert (report["c.csv"].missing_columns, report["c.csv"].extra_columns) == (["Z"], [])


def test_no_files(spark, data_dir, tmp_path):
    staged = stage(spark, {})
    assert load(spark, staged, registrations(spark, os.path.join(data_dir, "odd")).schema, tmp_path).count() == 0
    assert exam_years.load_report(spark, staged, ["K"]).count() == 0
