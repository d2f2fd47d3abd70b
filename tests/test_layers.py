"""Rows as they pass from exports to bronze, silver and gold, compared value by value."""

import pytest

from lakeforge import presets
from lakeforge.operators.cleaning import silver_transform
from lakeforge.plans import common, pipeline, registrations
from lakeforge.sinks import catalog, files
from lakeforge.sources import exports, paths
from lakeforge.sources.tables import registrations as read_registrations


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def export(spark, data_dir, tmp_path_factory):
    """The registrations as one export file of text, and the rows that it holds."""
    table = read_registrations(spark, f"{data_dir}/sf0.001").orderBy("NU_INSCRICAO")
    rows = [tuple(r) for r in table.collect()]
    folder = tmp_path_factory.mktemp("landing")
    lines = [";".join(table.columns), *(";".join("" if v is None else str(v) for v in r) for r in rows)]
    (folder / "MICRODADOS_2023.csv").write_bytes(("\n".join(lines) + "\n").encode(presets.CSV_ENCODING))
    return str(folder), rows


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_scans_and_projections_keep_values(spark, base):
    raw = read_registrations(spark, base)
    assert values(registrations.parquet_scan(spark, base)) == values(raw.select(*common.REPORT_COLUMNS))
    dropped = registrations.drop_columns(spark, base)
    assert dropped.columns == [c for c in common.REPORT_COLUMNS if c not in presets.DROPPED_COLUMNS]
    assert values(dropped) == values(raw.select(*dropped.columns))
    selected = registrations.select_existing(spark, base)
    assert selected.columns == [c for c in common.FACT_COLUMNS if c in raw.columns]
    assert values(selected) == values(raw.select(*selected.columns))


def test_converted_exports_equal_their_source(spark, base, export, tmp_path):
    folder, rows = export
    schema = read_registrations(spark, base).schema
    lines = exports.read_export_lines(spark, folder)
    for _ in range(2):
        back = pipeline.convert_exports(spark, lines, schema, f"{tmp_path}/bronze")
        assert back.schema == schema
        assert values(back) == sorted(rows, key=str)
    head = pipeline.head_export(spark, lines, schema, f"{tmp_path}/head", n=7, csv=True)
    assert [tuple(r)[2:] for r in head.orderBy("row_in_file").collect()] == rows[:7]
    assert values(files.read_csv_export(spark, f"{tmp_path}/head/head_amostra.csv", schema)) == sorted(rows[:7], key=str)


def test_landed_file_holds_the_same_bytes(spark, tmp_path):
    source = tmp_path / "raw.csv"
    source.write_bytes("A;B\r\n1;São\n\n ;\xff\n".encode("latin-1"))
    for _ in range(2):
        landed = files.land_file(spark, str(source), f"{tmp_path}/lake", "raw.csv")
    parts = [e.path.removeprefix("file:") for e in paths.list_dir(spark, landed) if e.name.startswith("part-")]
    assert b"".join(open(p, "rb").read() for p in parts) == source.read_bytes()


def test_whole_flow_publishes_the_cleaned_rows(spark, base, export, tmp_path):
    folder, _ = export
    raw = read_registrations(spark, base)
    pipeline.medallion(spark, folder, f"{tmp_path}/lake", "gold_layers", raw.schema, rows_per_chunk=300)
    for group, columns in presets.COLUMN_GROUPS.items():
        published = catalog.read_published(spark, "gold_layers", group)
        assert published.columns == list(columns)
        assert values(published) == values(silver_transform(raw).select(*columns))


def test_wide_writes_put_the_setting_of_the_session_back(spark, tmp_path):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with files.wide_projections(spark):
        assert spark.conf.get(name) == "8000"
    assert spark.conf.get(name) == before
    with pytest.raises(ZeroDivisionError), files.wide_projections(spark):
        1 / 0
    assert spark.conf.get(name) == before
