import os
from itertools import combinations

from pyspark.sql import functions as F

from lakeforge.plans import gold, lineage
from lakeforge.plans.registrations import cleaned
from lakeforge.sinks import catalog
from lakeforge.sources.tables import registrations


def test_cube_subtotals(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    fact = cleaned(spark, base).select("TP_PRESENCA_MT", *gold.DIMENSIONS, *gold.MEASURES.values())
    cube = gold.performance_cube(fact).toPandas()
    rows = fact.toPandas()
    assert not cube.duplicated(gold.DIMENSIONS).any()
    for n in range(len(gold.DIMENSIONS) + 1):
        for some in map(list, combinations(gold.DIMENSIONS, n)):
            rest = [d for d in gold.DIMENSIONS if d not in some]
            part = cube[cube[some].notna().all(axis=1) & cube[rest].isna().all(axis=1)]
            assert part.candidates.sum() == len(rows)
            assert part.present_day2.sum() == (rows.TP_PRESENCA_MT == "Presente").sum()
            if n == 2:
                expected = rows.groupby(some).NU_NOTA_MT.mean()
                got = part.set_index(some).mean_mt
                assert len(expected) == len(got) and (abs(got - expected).dropna() < 1e-9).all()


def test_cube_of_nothing(spark, data_dir):
    fact = cleaned(spark, os.path.join(data_dir, "odd")).limit(0)
    assert gold.performance_cube(fact).count() == 0


def test_deliveries_become_tables_of_their_name(spark, data_dir, tmp_path):
    rows = registrations(spark, os.path.join(data_dir, "odd"))
    for n, name in enumerate(["Região Sul", "Regiao Sul"], 1):
        rows.limit(n).write.parquet(f"{tmp_path}/bronze/{name}_chunk_1.parquet")
    rows.limit(5).write.parquet(f"{tmp_path}/bronze/Regiao Sul_chunk_2.parquet")
    gold.publish_deliveries(spark, f"{tmp_path}/bronze", ["Região Sul", "Regiao Sul", "Exterior"], f"{tmp_path}/silver",
                            "deliveries", f"{tmp_path}/gold")
    assert catalog.published_names(spark, "deliveries") == ["Regiao Sul", "Região Sul"]
    assert catalog.read_published(spark, "deliveries", "Região Sul").count() == 1
    assert catalog.read_published(spark, "deliveries", "Regiao Sul").count() == 7
    assert sorted(os.listdir(f"{tmp_path}/silver")) == ["Regiao Sul", "Região Sul"]


def test_layers_are_compared_file_by_file(spark, tmp_path):
    """Made-up chunks: whole, partly written, missing, doubled, empty, and without a source."""
    written = {"bronze": {"c 1": 3, "c_2": 3, "c_3": 3, "c_4": 3, "c_5": 0, "other": 1},
               "silver/a": {"c 1": 3, "c_2": 2, "c_3": 3, "c_4": 6, "c_5": 0, "c_9": 1},
               "silver/b": {"c 1": 3, "c_2": 3, "c_4": 3, "c_5": 0}}
    for folder, chunks in written.items():
        suffix = "" if folder == "bronze" else "_" + folder[-1]
        for stem, n in chunks.items():
            spark.range(n).withColumn("v", F.lit("x")).coalesce(1).write.parquet(f"{tmp_path}/{folder}/{stem}{suffix}.parquet")
    found = lineage.compare_layers(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", ["a", "b"], "c")
    assert {r.source_stem: tuple(r)[1:] for r in found.collect()} == {
        "c 1": (3, 3, 3, "complete"), "c_2": (3, 2, 3, "incomplete"), "c_3": (3, 3, None, "incomplete"),
        "c_4": (3, 6, 3, "excess"), "c_5": (0, 0, 0, "complete"), "c_9": (None, 1, None, "no_bronze")}
    none = lineage.compare_layers(spark, f"{tmp_path}/bronze", f"{tmp_path}/nothing", ["a"], "c")
    assert {r.status for r in none.collect()} == {"incomplete"}
