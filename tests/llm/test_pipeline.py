import os

import corpus_pipeline


def test_stages_chain_and_keep_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and 0.7 * docs.count() < good.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and {"doc_id", "bin", "size"} <= set(packed.columns)


def test_one_row_of_each_text_stays(spark):
    """Made-up rows that repeat ids: a copy under the id of a unique text, and rows alike in all."""
    words = [f"w{i}" for i in range(40)]
    text, near = " ".join(words), " ".join([*words, "more"])
    rows = [(3, text), (3, text), (5, near), (5, "a unique text of its own"), (6, text.upper()), (3, "another one"), (None, near), (None, "x"), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, None, None, 1, 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, component_id int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, text), (3, "another one"), (5, "a unique text of its own"), (8, None), (9, ""), (None, "x")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0
