"""Stages of the corpus pipeline on repeated rows and repeated ids."""

import random

import corpus_pipeline
from tests.llm.corpus import frame, words


def test_no_text_is_lost_or_repeated_where_ids_are_shared(spark, tmp_path):
    rng = random.Random(21)
    good = [words(rng, 120) for _ in range(60)]
    near = good[0] + " " + words(rng, 1)
    data = [(i, t, "en", "s", len(t)) for i, t in enumerate(good)]
    data += [(5, near, "en", "s", 9), (7, good[7], "en", "s", len(good[7])), (None, good[9] + " end", "en", "s", 1), (None, words(rng, 120), "en", "s", 2)]
    # every third labelled document is junk made up for the test
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in words(rng, 80).split()), "en", "s", 0) for i in range(40)] + [(5, "AB!! " * 80, "en", "s", 0)]
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = frame(spark, data + junk)
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    texts = sorted(r.text for r in kept.collect())
    assert texts == sorted({d[1] for d in data}) and kept.columns == docs.columns
    left = corpus_pipeline.keep_one_of_each_group(spark, kept, str(tmp_path)).collect()
    # near copies of 0 and 9 go or replace them; all other texts stay, also those that share an id with a copy
    texts = [r.text for r in left]
    assert len(texts) == len(set(texts)) == 61 and set(good) - {good[0], good[9]} <= set(texts)
    again = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, data + data), str(tmp_path))
    assert again.count() == 61
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each_group):
        assert stage(spark, frame(spark, []), str(tmp_path)).count() == 0
