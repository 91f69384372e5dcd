"""Quality rules and models, toxicity, source mixing and neighbours on made-up rows."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpus import frame, rows, words
from tillflow.llm.mixing import mix_sources, schedule
from tillflow.llm.neighbours import nearest_neighbours
from tillflow.llm.quality_model import score_quality
from tillflow.llm.quality_rules import apply_rules
from tillflow.llm.toxicity import score_toxicity


def test_rule_measures_match_brute_force(spark):
    texts = [r[1] for r in rows()] + ["a b c d e f g h " * 2 + "x # $$ y", "l one\nl one\n\nl two\nl one"]
    found = {r.doc_id: r for r in apply_rules(frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert found[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[i].n_repeat_words == len(repeated)
        assert found[i].base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_quality_model_tells_held_out_junk_apart(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randint(30, 200)) if i % 3 else " ".join(w.upper() + "!!" for w in words(rng, 80).split()) for i in range(300)]
    docs = frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)] + [(900, None, "", "", 0), (901, "", "", "", 0)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = score_quality(spark, docs, labels).toPandas().set_index("doc_id")
    assert len(found) == 302 and found.score.between(0, 1).all()
    held = found[found.held_out & (found.index < 300)]
    assert len(held) > 50 and ((held.index % 3 > 0) == (held.predicted == 1)).mean() > 0.97
    assert score_quality(spark, docs, labels.limit(0)).where("score != 0.5").count() == 0


def test_toxicity_chain_finds_held_out_documents(spark):
    rng = random.Random(7)  # "badword" stands for abuse in these made-up texts
    texts = [words(rng, 40) + (" Badword, " if i % 4 == 0 else " ") + words(rng, 10) for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, sound int, toxic int")
    docs = frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)])
    found = score_toxicity(spark, docs, labels, ["sound", "toxic"]).collect()
    assert {r.doc_id for r in found if r.toxic} == set(range(0, 400, 4)) and len(found) == 402
    assert score_toxicity(spark, docs, labels.limit(0), ["toxic"]).where("toxic").count() == 0


def test_toxicity_is_found_in_unseen_forms_of_a_word(spark):
    rng = random.Random(11)  # "schlimm" and made-up endings stand for abuse in these made-up texts
    texts = [words(rng, 40) + (f" schlimm{words(rng, 1)} " if i % 4 == 0 else " ") + words(rng, 10) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = score_toxicity(spark, frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)]), labels, ["toxic"])
    assert {r.doc_id for r in found.where("toxic").collect()} == set(range(0, 400, 4))


def most_off(weights, slots):
    """How many blocks any source is off its target after any of the first slots, with blocks enough for all."""
    total = sum(weights.values())
    order = {s: i for i, s in enumerate(weights)}
    target = np.array([w / total for w in weights.values()])
    placed, worst = np.zeros(len(weights)), 0
    for t, (source, block, slot) in enumerate(schedule({s: int(2 + slots * w / total) for s, w in weights.items()}, weights)[:slots]):
        i = order[source]
        assert slot == t and block == placed[i]
        placed[i] += 1
        worst = max(worst, abs(placed - target * (t + 1)).max())
    return worst


def test_every_source_stays_within_one_block_of_its_target():
    rng = random.Random(13)
    assert most_off({"a": 1.0, "b": 1.0, "c": 1.0}, 100_000) < 1
    assert most_off({"a": 1_000_000.0, None: 10.0, "None": 3.7}, 100_000) < 1
    assert most_off({str(i): rng.random() ** 4 + 1e-4 for i in range(60)}, 100_000) < 1


def test_ten_thousand_sources_are_scheduled_and_none_is_lost():
    blocks = {str(i): i % 7 + 1 for i in range(10_000)}
    got = schedule(blocks, {s: float(len(s)) for s in blocks})
    assert Counter(s for s, _, _ in got) == blocks and [t for _, _, t in got] == list(range(len(got)))


def test_all_documents_are_mixed_once_in_order(spark):
    weights = {"a": 5.0, "b": 2.5, "c": 1.0, None: 0.5}
    data = [(i % 400, "t", "x", ("a", "b", "c", None)[i % 4], 1) for i in range(800)]
    mixed = mix_sources(spark, frame(spark, data).withColumnRenamed("lang", "mix_slot"), weights, block_documents=5).collect()
    assert sorted((r.doc_id, str(r.source)) for r in mixed) == sorted((r[0], str(r[3])) for r in data)
    assert [(r.mix_slot, r.mix_offset) for r in mixed] == sorted({(r.mix_slot, r.mix_offset) for r in mixed})
    assert mix_sources(spark, frame(spark, []), {}).count() == 0


def test_neighbours_reach_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    right = 0
    for q, own in found.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert q not in set(own.vec_id) and own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, scores[own.vec_id], rtol=1e-12) and own.score.is_monotonic_decreasing
        right += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
    assert right >= 0.9 * 300 and found.query_id.nunique() == 30
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbours_of_very_long_vectors_and_ties(spark):
    long = [(0, [1e200, 0.0, 1.0]), (1, [1.0, 2.0, 3.0]), (2, [3.0, 2.0, 1.0]), (4, [3.0, 2.0, 1.0]), (3, [3.0, 2.0, 1.0]), (5, [-1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(long, "vec_id long, embedding array<double>").selectExpr("*", "7 rank", "8 score")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_neighbours(vectors, vectors.where("vec_id < 2"), k=4).collect()}
    assert [found[0, i] for i in (1, 2, 3, 4)] == [(2, 3e200), (3, 3e200), (4, 3e200), (1, 1e200)]
    assert [found[1, i] for i in (1, 2, 3, 4)] == [(0, 1e200), (2, 10.0), (3, 10.0), (4, 10.0)]


def test_of_many_equal_neighbours_the_smallest_ids_come_first(spark):
    rng = np.random.default_rng(3)
    same = rng.standard_normal(8)
    rows = [(i, (same if i % 2 else rng.standard_normal(8) / 9).tolist()) for i in rng.permutation(3000).tolist()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 1"), k=5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 3), (2, 5), (3, 7), (4, 9), (5, 11)]
