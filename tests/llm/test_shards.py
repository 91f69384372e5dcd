"""Shards: nearly equal bytes, every row once, and splits at weighted medians."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import frame, rows
from tillflow.llm.shards import shard_documents


def sizes_by_shard(got):
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_even_bytes_with_a_hot_source_and_many_copies(spark):
    data = [(i, "same words again" if i % 3 == 0 else f"text {i} " + "ab " * (i * 37 % 50), "en", "hot" if i % 2 else f"s{i % 11}", 0)
            for i in range(6000)]
    total = sum(len(d[1]) + 1 for d in data)
    for shards, target in ((5, None), (16, total / 16)):
        got = shard_documents(spark, frame(spark, data), shards, target).collect()
        sizes = sizes_by_shard(got)
        assert sorted((r.doc_id, r.text) for r in got) == [(d[0], d[1]) for d in data]
        mean = sum(sizes.values()) / shards
        assert set(sizes) == set(range(shards)) and all(abs(s - mean) <= 4 * 170 + mean / 500 for s in sizes.values())


def test_splits_like_a_tree_built_in_memory(spark):
    """With one size for all, the parts are those of a k-d tree over distinct points."""
    points = [(i, "abcd", None, None, 0, float(i * 7919 % 1000), float(i * 104729 % 499)) for i in range(400)]
    docs = spark.createDataFrame(points, "doc_id long, text string, lang string, source string, n_chars long, x double, y double")
    got = shard_documents(spark, docs, 8, None, dimensions={"x": F.col("x"), "y": F.col("y")}).collect()
    spans = [max(p[d] for p in points) - min(p[d] for p in points) for d in (5, 6)]

    def tree(part, shards):
        if shards == 1:
            return [{p[0] for p in part}]
        width = [(max(p[d] for p in part) - min(p[d] for p in part)) / s for d, s in zip((5, 6), spans)]
        part = sorted(part, key=lambda p: p[5 + width.index(max(width))])
        half = len(part) // 2
        return tree(part[:half], shards // 2) + tree(part[half:], shards // 2)

    found = defaultdict(set)
    for r in got:
        found[r.shard].add(r.doc_id)
    assert [found[i] for i in range(8)] == tree(points, 8)


def test_odd_rows_and_clashing_columns(spark):
    data = rows() + rows()[:20] + [(None, None, None, None, None), (None, "x", None, None, None)]
    got = shard_documents(spark, frame(spark, data).selectExpr("*", "1 slot", "2 shard", "3 bin"), 3).collect()
    sizes_by_shard(got)
    assert len(got) == len(data) and {r.bin for r in got} == {3}
    assert shard_documents(spark, frame(spark, [])).collect() == []
    assert shard_documents(spark, frame(spark, rows()[:1])).count() == 1
