from lakeforge import presets
from lakeforge.plans.gate import publish_passing
from lakeforge.sinks import catalog

UNKNOWN = presets.DEFAULT_LABEL
KINDS = "source_stem string, label string, value double, rare string"


def test_chunks_that_lost_a_column_are_held_back(spark, tmp_path):
    rows = [("whole", "x", 1.0, None)] * 3 + [("partly", "x", None, None), ("partly", UNKNOWN, 2.0, "r")]
    rows += [("no label", UNKNOWN, 1.0, None), ("no label", None, 1.0, None), ("no value", "x", None, "r"), ("neither", None, None, None)]
    df = spark.createDataFrame(rows, KINDS)
    columns = ["label", "value", "rare"]
    for _ in range(2):
        audit = publish_passing(spark, df, columns, "gate_test", "fact", str(tmp_path))
        assert {r.source_stem: (r.row_count, r.failed_columns, r.published) for r in audit.collect()} == {
            "whole": (3, [], True), "partly": (2, [], True), "no label": (2, ["label"], False),
            "no value": (1, ["value"], False), "neither": (1, ["label", "value"], False)}
        gold = catalog.read_published(spark, "gate_test", "fact")
        assert sorted(map(str, gold.collect())) == sorted(
            map(str, df.filter("source_stem in ('whole', 'partly')").select(*columns).collect()))


def test_no_chunks(spark, tmp_path):
    audit = publish_passing(spark, spark.createDataFrame([], KINDS), ["label", "value"], "gate_none", "fact", str(tmp_path))
    assert audit.count() == 0
    assert catalog.read_published(spark, "gate_none", "fact").count() == 0
