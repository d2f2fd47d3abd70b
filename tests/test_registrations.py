import os

import pytest

from helpers import assert_same, duck
from lakeforge.plans import registrations as R

CASES = [
    (R.silver_transform, R.SILVER_TRANSFORM_SQL),
    (R.silver_transform_reference_order, R.SILVER_TRANSFORM_REFERENCE_ORDER_SQL),
    (R.fato_principal_table, R.FATO_PRINCIPAL_SQL),
    (R.itens_patrimonio_table, R.ITENS_PATRIMONIO_SQL),
    (R.decode_column, R.DECODE_COLUMN_SQL),
    (R.income_band_value, R.INCOME_BAND_VALUE_SQL),
    (R.asset_membership_flags, R.ASSET_MEMBERSHIP_FLAGS_SQL),
    (R.asset_row_sum, R.ASSET_ROW_SUM_SQL),
    (R.economic_capital_index, R.ECONOMIC_CAPITAL_INDEX_SQL),
    (R.zero_pad_place_code, R.ZERO_PAD_PLACE_CODE_SQL),
    (R.split_place_code, R.SPLIT_PLACE_CODE_SQL),
    (R.coerce_essay_score, R.COERCE_ESSAY_SCORE_SQL),
    (R.clip_scores, R.CLIP_SCORES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, query, sql):
    base = os.path.join(data_dir, sf)
    assert_same(query(spark, base), duck(base, sql))


def test_row_count_kept(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(base, "registrations.parquet"))
    assert R.silver_transform(spark, base).count() == raw.count()


def test_reference_order_loses_index(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = R.silver_transform_reference_order(spark, base)
    assert df.filter("CAPITAL_ECONOMICO is not null or RENDA_FAMILIAR is not null").count() == 0
    assert R.silver_transform(spark, base).filter("CAPITAL_ECONOMICO is not null").count() > 0


def test_silver_plan_is_one_narrow_stage(spark, data_dir):
    df = R.silver_transform(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
