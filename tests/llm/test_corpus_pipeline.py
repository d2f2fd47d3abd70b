import base64
import os

import corpus_pipeline

# Made-up documents, labels and vocabulary for the test.
WORDS = "river mill town night sea stone road field wind light house door rain tree hill bird".split()


def text(k, extra=""):
    return " ".join(WORDS[(k * 7 + i * (k % 5 + 1) + i * i) % 16] + str((k * i) % 11) for i in range(40)) + extra


def test_stages(spark, tmp_path, monkeypatch):
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", os.fspath(tmp_path))
    secret = " token = " + "0123456789abcdef" * 2
    rows = [(k, text(k, secret if k == 3 else " vile" if k % 4 == 1 else "")) for k in range(80)]
    rows += [(500, text(2)), (501, text(2) + " more"), (502, None), (None, text(90))]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 4 == 1)) for k in range(80)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert not any(k % 4 == 1 for k in seen["quality classifier"] if k is not None and k < 80)
    assert not {500, 501} & set(seen["near duplicates"]) and {2, None} <= set(seen["near duplicates"])
    assert "[SECRET]" in seen["secrets"][3].text and seen["secrets"][3].n_chars == len(seen["secrets"][3].text)
    last = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert last and all(r.n_tokens == len(r.ids) > 0 for r in last)
