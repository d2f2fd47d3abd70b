import os

import pytest

from helpers import assert_same, duck
from lakeforge.plans import analytics as A
from lakeforge.plans import lake as L
from lakeforge.plans import registrations as R

AGG = [
    (A.capital_index_by_state, A.CAPITAL_INDEX_BY_STATE_SQL),
    (A.scores_by_income_band, A.SCORES_BY_INCOME_BAND_SQL),
    (A.essay_status_distribution, A.ESSAY_STATUS_DISTRIBUTION_SQL),
    (A.scores_by_school_type, A.SCORES_BY_SCHOOL_TYPE_SQL),
    (A.practice_vs_regular_scores, A.PRACTICE_VS_REGULAR_SCORES_SQL),
    (A.score_histogram, A.SCORE_HISTOGRAM_SQL),
    (A.score_percentiles_by_state, A.SCORE_PERCENTILES_BY_STATE_SQL),
    (A.capital_index_deciles, A.CAPITAL_INDEX_DECILES_SQL),
    (A.attendance_by_subject, A.ATTENDANCE_BY_SUBJECT_SQL),
]

LAKE = [
    (L.current_lake_objects, L.CURRENT_LAKE_OBJECTS_SQL),
    (L.lake_folder_inventory, L.LAKE_FOLDER_INVENTORY_SQL),
    (L.gold_folder_plan, L.GOLD_FOLDER_PLAN_SQL),
    (L.bronze_chunk_listing, L.BRONZE_CHUNK_LISTING_SQL),
    (L.stale_silver_outputs, L.STALE_SILVER_OUTPUTS_SQL),
    (L.late_lake_arrivals, L.LATE_LAKE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", AGG, ids=[c[0].__name__ for c in AGG])
def test_aggregates_match_reference_sql(spark, data_dir, sf, query, sql):
    base = os.path.join(data_dir, sf)
    assert_same(query(spark, base), duck(base, sql, {"cleaned": R.SILVER_TRANSFORM_SQL}))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", LAKE, ids=[c[0].__name__ for c in LAKE])
def test_lake_queries_match_reference_sql(spark, data_dir, sf, query, sql):
    base = os.path.join(data_dir, sf)
    assert_same(query(spark, base), duck(base, sql))


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r["CO_UF_ESC"]: r for r in A.score_percentiles_by_state(spark, base).collect()}
    approx = A.approx_score_quantiles_by_state(spark, base).collect()
    vals = duck(base, "SELECT CO_UF_ESC, NU_NOTA_MT FROM cleaned WHERE CO_UF_ESC IS NOT NULL "
                      "AND NU_NOTA_MT IS NOT NULL", {"cleaned": R.SILVER_TRANSFORM_SQL})
    for r in approx:
        e = exact[r["CO_UF_ESC"]]
        assert r["n"] == e["n"]
        v = sorted(vals[vals.CO_UF_ESC == r["CO_UF_ESC"]].NU_NOTA_MT)
        for q in ("p25", "p50", "p75"):
            lo = v.index(e[q])
            hi = lo + v.count(e[q]) - 1
            got_lo = v.index(r[q])
            got_hi = got_lo + v.count(r[q]) - 1
            assert got_hi >= lo - 0.01 * len(v) and got_lo <= hi + 0.01 * len(v)


def test_heavy_hitters_match_exact_top(spark, data_dir):
    from lakeforge.plans import quality as Q
    base = os.path.join(data_dir, "odd")
    got = Q.heavy_hitter_municipalities(spark, base).toPandas()
    exp = duck(base, "SELECT CO_MUNICIPIO_ESC, count(*) AS n FROM registrations WHERE CO_MUNICIPIO_ESC "
                     "IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1 LIMIT 10")
    assert list(got.CO_MUNICIPIO_ESC) == list(exp.CO_MUNICIPIO_ESC)
    assert list(got["rank"]) == list(range(1, 11))
