"""The corpus pipeline from stored documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline


def test_pipeline_drops_junk_and_copies_and_masks_personal_data(spark, tmp_path, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_path.rpartition("/")[0])
    # Made-up documents: clean ones, a near copy, junk, one with an invented address, and odd rows.
    clean = {i: " ".join(f"w{(i * 37 + k * (i + 3)) % 997}" for k in range(120)) for i in range(12)}
    texts = clean | {20: f"{clean[0]} end", 21: "# | # | #", 22: f"{clean[5][::-1]} write to someone@example.org", 23: None, 24: ""}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    kept = {r.doc_id: r.text for r in kept.collect()}
    assert len(kept.keys() & {0, 20}) == 1 and kept.keys() | {0, 20} == clean.keys() | {20, 22}
    assert all(kept[i] == clean[i] for i in range(1, 12)) and "someone@example.org" not in kept[22]

    encode, read = Tokenizer.from_file(tokenizer_path).encode, Counter()
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        want = [*encode(kept[r.doc_id], add_special_tokens=False).ids, 2]
        assert np.frombuffer(bytes(r.ids), dtype="<u4").tolist() == want[r.start:r.start + r.length]
        read[r.doc_id] += r.length / len(want)
    # The mix may read a document up to twice, always whole.
    assert read and all(round(n, 6) in (1, 2) for n in read.values())
