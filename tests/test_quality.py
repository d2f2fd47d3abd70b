import os

import pytest

from helpers import assert_same, duck
from lakeforge.plans import quality as Q

CASES = [
    (Q.municipality_code_check, Q.MUNICIPALITY_CODE_CHECK_SQL),
    (Q.municipality_enrichment, Q.MUNICIPALITY_ENRICHMENT_SQL),
    (Q.dictionary_conflicts, Q.DICTIONARY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, query, sql):
    base = os.path.join(data_dir, sf)
    assert_same(query(spark, base), duck(base, sql))


def test_duplicates_copies_and_versions(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r["NU_INSCRICAO"]: (r["copies"], r["versions"]) for r in Q.registration_duplicates(spark, base).collect()}
    raw = spark.read.parquet(os.path.join(base, "registrations.parquet")).toPandas()
    expected = {}
    for key, g in raw.groupby("NU_INSCRICAO"):
        if len(g) > 1:
            versions = len({tuple("~nan" if isinstance(v, float) and v != v else v for v in row)
                            for row in g.itertuples(index=False)})
            expected[key] = (len(g), versions)
    assert got == expected


def test_dedupe_keeps_last_delivery(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = Q.dedupe_registrations(spark, base).toPandas()
    raw = spark.read.parquet(os.path.join(base, "registrations.parquet")).toPandas()
    last = raw.groupby("NU_INSCRICAO").tail(1).set_index("NU_INSCRICAO")
    assert len(got) == raw.NU_INSCRICAO.nunique()
    g = got.set_index("NU_INSCRICAO")
    same = (g["NU_NOTA_MT"].fillna(-1.0) == last.loc[g.index, "NU_NOTA_MT"].fillna(-1.0))
    assert same.all()


def test_approx_distinct_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r[0]: r[1] for r in Q.approx_distinct_registrations_by_municipality(spark, base).collect()}
    exact = duck(base, Q.APPROX_DISTINCT_EXACT_SQL)
    for code, n in zip(exact.CO_MUNICIPIO_ESC, exact.registrations):
        assert abs(got[code] - n) <= max(0.1 * n, 2)


def test_codebook_coverage_counts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    cov = {r["column_name"]: r for r in Q.codebook_coverage(spark, base).collect()}
    assert len(cov) == 22
    sexo = duck(base, "SELECT count(*) AS rows, count(*) FILTER (WHERE TP_SEXO IS NULL) AS nulls, "
                      "count(*) FILTER (WHERE TP_SEXO NOT IN ('M', 'F')) AS unmatched FROM registrations")
    r = cov["TP_SEXO"]
    assert (r["rows"], r["null_rows"], r["unmatched_rows"]) == tuple(int(x) for x in sexo.iloc[0])
    assert list(r["unmatched_codes"]) == sorted(r["unmatched_codes"])
    assert "Não informado" not in r["unmatched_codes"]
    assert "0" not in cov["TP_ANO_CONCLUIU"]["unmatched_codes"]


def test_score_quality_counts_add_up(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    for r in Q.score_quality_report(spark, base).collect():
        parts = r["null_rows"] + r["unparseable_rows"] + r["nan_rows"] + r["below_rows"] + r["above_rows"] + r["valid_rows"]
        assert parts == r["rows"]


def test_decode_by_dictionary_never_null(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    df = Q.decode_by_dictionary(spark, base)
    for c in Q.DICTIONARY_COLUMNS:
        assert df.filter(df[c].isNull()).count() == 0
    conflicts = {(r["variable"], r["code"]) for r in Q.dictionary_conflicts(spark, base).collect()}
    assert conflicts


@pytest.mark.parametrize("more", [0, 60_000])
def test_decoding_by_dictionaries_of_any_size(spark, more):
    rows = spark.createDataFrame([(1, "A", 3), (2, "B", None), (3, None, 4), (1, "A", 3)], "k long, q string, n long")
    entries = spark.createDataFrame([("q", "A", "um"), ("n", "3", "tres"), ("n", "A", "x")],
                                    "variable string, code string, label string")
    entries = entries.union(spark.range(more).selectExpr("'q'", "concat('c', id)", "'y'"))
    other = Q.presets.DEFAULT_LABEL
    assert sorted(map(tuple, Q.decode_with(rows, entries, ["q", "n"]).collect())) == [
        (1, "um", "tres"), (1, "um", "tres"), (2, other, other), (3, other, other)]
