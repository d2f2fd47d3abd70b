import random

import pytest

from lakeforge.sinks import catalog
from lakeforge.streaming.scores import replace_copies, state_scores

KINDS = "NU_INSCRICAO long, SG_UF_ESC string, TP_PRESENCA_MT long, NU_NOTA_MT double"


def deliveries():
    """Made-up deliveries in which registrations move between states, lose scores and come again."""
    rng = random.Random(7)
    files = [[(rng.randrange(40), rng.choice(["SP", "RJ", "sp", None]), rng.choice([0, 1, 2, None]),
               rng.choice([None, float("nan"), -5.0, 1200.0, 0.1, 333.3, 500.7])) for _ in range(30)] for _ in range(4)]
    files[0].append((99, "AC", 1, 700.0))
    files[3].append((99, "SP", 1, None))
    return files


def expected(files):
    last = {row[0]: row for rows in files for row in rows}
    out = {}
    for state in {r[1] for r in last.values()}:
        mine = [r for r in last.values() if r[1] == state]
        scores = [min(max(r[3], 0.0), 1000.0) for r in mine if r[3] is not None and r[3] == r[3]]
        out[state] = (len(mine), sum(r[2] == 1 for r in mine), len(scores), sum(scores) / len(scores) if scores else None)
    return out


def write_one(spark, rows, staged, target):
    spark.createDataFrame(rows, KINDS).coalesce(1).write.parquet(str(staged))
    next(staged.glob("part-*.parquet")).rename(target)


@pytest.mark.parametrize("waves, files_per_batch", [([4], 1), ([1, 2, 1], 2), ([4], 10)])
def test_table_follows_deliveries_however_they_are_cut(spark, tmp_path, waves, files_per_batch):
    files, watch = deliveries(), tmp_path / "watch"
    watch.mkdir()
    schema = spark.createDataFrame([], KINDS).schema
    arrived = 0
    for n in waves:
        for k in range(arrived, arrived + n):
            write_one(spark, files[k], tmp_path / f"staged-{k}", watch / f"{k}.parquet")
        arrived += n
        for _ in range(2):  # the second run finds nothing new
            state_scores(spark, str(watch), schema, f"{tmp_path}/totals", f"{tmp_path}/checkpoint", "stream_test", "scores",
                         f"{tmp_path}/gold", files_per_batch)
        found = {r[0]: tuple(r)[1:] for r in catalog.read_published(spark, "stream_test", "scores").collect()}
        wanted = expected(files[:arrived])
        assert set(found) == set(wanted)
        for state, values in wanted.items():
            assert found[state] == pytest.approx(values, rel=1e-12)


def test_a_batch_replaces_only_older_copies(spark):
    kinds = "NU_INSCRICAO long, copy struct<file: string, row: long, place: string>"
    known = spark.createDataFrame([(1, ("a", 0, "SP")), (1, ("b", 3, "RJ")), (2, ("c", 5, None)), (4, ("a", 1, "AC"))], kinds)
    batch = spark.createDataFrame([(1, ("b", 9, "SP")), (1, ("b", 10, None)), (2, ("c", 4, "SP")), (3, ("b", 1, "SP")), (None, ("b", 2, "SP"))], kinds)
    found = {r[0]: (r[1], r[2]) for r in replace_copies(batch, known).select("NU_INSCRICAO", "copy.row", "old.row").collect()}
    assert found == {1: (10, 3), 3: (1, None), None: (2, None)}
    assert replace_copies(batch, None).filter("old IS NOT NULL").count() == 0
