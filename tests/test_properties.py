import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.operators import cleaning as ops
from lakeforge.plans import registrations as R

score_text = st.one_of(st.none(), st.sampled_from(["*", "abc", "512,5", " 600", "1e3", "NaN", "", "inf", "-5"]),
                       st.floats(allow_nan=True, allow_infinity=True, width=32).map(str))
cells = st.one_of(st.none(), st.sampled_from(["*", ".", "a.b", "**", " *", "", "B", "b"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(score_text, cells), min_size=1, max_size=20))
def test_clip_and_nullify_are_idempotent_and_in_range(spark, rows):
    df = spark.createDataFrame(rows, "NU_NOTA_REDACAO string, Q010 string")
    once = ops.nullify_sentinels(ops.clip_scores(df))
    twice = ops.nullify_sentinels(ops.clip_scores(once))
    a = sorted(once.collect(), key=str)
    assert a == sorted(twice.collect(), key=str)
    for r in a:
        assert r.NU_NOTA_REDACAO is None or 0.0 <= r.NU_NOTA_REDACAO <= 1000.0
        assert r.Q010 not in presets.SENTINELS


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 25)), st.one_of(st.none(), st.text(max_size=2))),
                min_size=1, max_size=20))
def test_decoded_columns_are_never_null(spark, rows):
    df = spark.createDataFrame(rows, "TP_FAIXA_ETARIA bigint, TP_SEXO string")
    out = ops.decode_codebook(df)
    assert out.filter(F.col("TP_FAIXA_ETARIA").isNull() | F.col("TP_SEXO").isNull()).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(base, "registrations.parquet"))
    a = ops.silver_transform(raw).select(*presets.COLUMN_GROUPS["fato_principal"])
    b = ops.silver_transform(raw.repartition(13)).select(*presets.COLUMN_GROUPS["fato_principal"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert R.silver_transform(spark, base).count() == raw.count()
