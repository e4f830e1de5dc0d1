"""The pipeline over a small made-up folder of tables."""

import corpus_pipeline


def test_stages_take_effect(spark, frame, tmp_path):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(0, text, "a"), (1, text + " ", "a"), (2, text.replace("w7 ", "x "), "b"), (3, "quite another text", "b"), (4, None, None)]
    rows += [(10 + i, f"clean words {i}" if i % 2 else f"you scum {i}", "a") for i in range(60)]
    frame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    frame([(10 + i, 1 - i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {0, 3, 4} | {10 + i for i in range(60) if i % 2}
