"""The corpus pipeline on a few documents: every stage's decision takes effect."""

from __future__ import annotations

import corpus_pipeline
from test_text_operators import prose


def test_stages_remove_poor_copied_and_leaked_documents_and_hide_secrets(spark, tmp_path):
    item = prose(900, 30)
    token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"  # made up
    texts = {i: prose(i, 80) for i in range(60)}
    texts |= {i: " ".join(w + "$$$" for w in prose(i, 80).split()) for i in range(60, 80)}
    texts |= {100: texts[3], 101: f"{prose(101, 60)} {item}", 102: f'{prose(102, 60)} token = "{token}"'}
    rows = [(i, t, "en", "s", len(t), 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, str(tmp_path)), name)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "secrets":
            assert token not in docs.where("doc_id = 102").first().text
    everything = {*range(60), 100, 101, 102}
    assert kept[0] == everything
    assert kept[1] == everything - {100}
    assert kept[2] == kept[3] == kept[4] == everything - {100, 101}
