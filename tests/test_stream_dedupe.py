import json

import pytest

from lakeforge.streaming import jobs

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.mark.parametrize("first_store", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"])
def test_seen_keys_are_kept_on_disk_and_survive_a_restart(spark, tmp_path, monkeypatch, first_store):
    """A checkpoint that began with the store in memory is resumed with it."""
    watch, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("watch", "sink", "checkpoint"))
    before = spark.conf.get(PROVIDER)
    for k, ids in enumerate([range(0, 20), range(10, 30), range(0, 30)]):
        rows = spark.createDataFrame([(i % 25, "x") for i in ids], "NU_INSCRICAO long, name string")
        rows.coalesce(1).write.mode("append").parquet(watch)
        with monkeypatch.context() as patch:
            if k == 0 and first_store.startswith("HDFS"):
                patch.setattr(jobs, "state_on_disk", lambda _: patch.context())
            jobs.dedupe_registrations_stream(spark, watch, rows.schema, sink, checkpoint)
        assert spark.conf.get(PROVIDER) == before
    assert sorted(r.NU_INSCRICAO for r in spark.read.parquet(sink).collect()) == list(range(25))
    for batch in (tmp_path / "checkpoint" / "offsets").glob("[0-9]*"):
        assert json.loads(batch.read_text().splitlines()[1])["conf"][PROVIDER].endswith(first_store)
