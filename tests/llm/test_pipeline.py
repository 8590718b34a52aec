"""The chain from raw documents to packed sequences."""

import random

import corpus_pipeline


def test_copies_are_found_whatever_their_ids(spark, tmp_path):
    # Texts made up for the test.
    a, b, c, d = (" ".join(random.Random(i).choices("ash birch cedar elm fir hazel larch maple oak".split(), k=60)) for i in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, a), (5, c), (8, d), (8, f"{d} yew")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id bigint, text string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 1, 5, 8]
