import math
import os

from helpers import duck
from lakeforge.operators.ordering import with_previous
from lakeforge.plans import history


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return (a is None) == (b is None) and a == b


def test_corrections_match_a_walk_over_the_file(spark, data_dir):
    table = duck(os.path.join(data_dir, "odd"), "SELECT * FROM registrations").astype(object)
    last, expected = {}, {}
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "registrations.parquet")).coalesce(1).collect()
    assert len(rows) == len(table)
    for at, row in enumerate(rows, 1):
        old = last.get(row.NU_INSCRICAO)
        if old:
            for name in table.columns:
                if not same(old[name], row[name]):
                    pair = (old[name], row[name])
                    text = any(isinstance(v, str) for v in pair)
                    expected[at, name] = (row.NU_INSCRICAO, *pair, None, None) if text else (row.NU_INSCRICAO, None, None, *pair)
        last[row.NU_INSCRICAO] = row
    found = history.registration_corrections(spark, os.path.join(data_dir, "odd")).collect()
    assert len(found) == len(expected) > 0
    for at, key, name, *values in found:
        assert all(same(a, b) for a, b in zip((key, *values), expected[at, name])), (at, name)


def test_equal_cells_and_one_key_with_many_copies(spark):
    """Made-up rows: nulls, NaN, both zeros, blanks and capitals, and a key with most of the rows."""
    nan = float("nan")
    rows = [(0, 1, nan, "a"), (1, 1, nan, "a"), (2, 1, 0.0, "a "), (3, 1, -0.0, "A"), (4, 1, None, None), (5, 1, None, None),
            (6, None, 1.0, "x"), (7, None, 2.0, "y"), (8, 2, 1.0, "x")]
    rows += [(k, 3, float(k // 100), "t") for k in range(10, 3000)]
    df = spark.createDataFrame(rows, "pos long, id long, v double, t string").repartition(5)
    found = sorted(map(tuple, history.cell_changes(df, "id", "pos").filter("id < 3").collect()))
    assert [r[:3] for r in found] == [(2, 1, "t"), (2, 1, "v"), (3, 1, "t"), (4, 1, "t"), (4, 1, "v")]
    assert found[0][3:] == ("a", "a ", None, None)
    assert [r.pos for r in history.cell_changes(df, "id", "pos").filter("id = 3").orderBy("pos").collect()] == list(range(100, 3000, 100))
    steps = with_previous(df, "id", "pos", "before", bucket_width=7).filter("id = 3").orderBy("pos").collect()
    assert [r.before for r in steps] == [None, *range(10, 2999)]


def test_columns_that_return_or_change_case(spark):
    versions = {1: {"a": "bigint", "b": None}, 4: {"a": "double", "b": None}, 6: {"A": "double"}, 9: {"A": "double", "b": "string"}}
    rows = [("t", v, c, kind) for v, columns in versions.items() for c, kind in columns.items()] * 2 + [("T", 5, "a", "bigint")]
    found = history.schema_changes(spark.createDataFrame(rows, "table_name string, version_id long, column_name string, data_type string"))
    assert sorted(tuple(r)[1:5] for r in found.collect()) == [
        (4, 1, "a", "retyped"), (6, 4, "A", "added"), (6, 4, "a", "dropped"), (6, 4, "b", "dropped"), (9, 6, "b", "added")]
