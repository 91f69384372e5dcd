"""Token ids, token files and packing against encoding each text in one piece."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import frame, rows, words
from tillflow.llm.packing import best_fit, pack_documents
from tillflow.llm.storage import WorkFolder
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokens import WordTokenizer


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(encoder, text):
    return np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_words_are_the_ids_of_the_text(name):
    rng, encoder = random.Random(0), WordTokenizer(tokenizer_file(name), max_words=500)
    parts = ["a", "B", "é", " ", "  ", "\n", "\n\n", "\t", "'s", "1", "!", "\0", "\x1c", "́", "\xa0", "　", "<|endoftext|>", "日", "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + ["", None]
    for at in range(0, len(texts), 100):
        assert encoder.encode(texts[at:at + 100]) == [whole(encoder, t) for t in texts[at:at + 100]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_a_text_get_their_own_ids(name):
    plain, texts = Tokenizer.from_file(tokenizer_file(name)), ["a b <|endoftext|> c", "x<|endoftext|>y\n z", "<|endoftext|>", "no  special\n"]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordTokenizer(tokenizer_file(name)).encode(texts) == expected


def test_token_files_give_back_all_ids_in_order(spark):
    path, folder = tokenizer_file("byte_bpe_50k.json"), WorkFolder(spark, "test").path
    write_token_files(spark, frame(spark).repartition(3), folder, path)
    encoder, start = WordTokenizer(path), 0
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    for doc_id, text, *_ in rows():
        ids = whole(encoder, text) + bytes(4)
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    assert len(found) == len(rows())
    some = read_token_files(spark, folder, frame(spark).where("doc_id in (3, 40)")).collect()
    assert {r.doc_id: r.start for r in some} == {i: found[i].start for i in (3, 40)}


def test_token_files_of_an_empty_table(spark):
    folder = WorkFolder(spark, "test").path
    write_token_files(spark, frame(spark, []), folder, tokenizer_file("byte_bpe_50k.json"))
    assert read_token_files(spark, folder).count() == 0


def test_best_fit_fills_bins_without_overlap():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(12)}
        places, bins = best_fit(counts, 40)
        taken, ranks = np.zeros((bins, 40), int), {n: [] for n in counts}
        for length, rank, n, first, each, offset in places:
            for k in range(n):
                at = offset + k % each * length
                assert at + length <= 40
                taken[first + k // each, at:at + length] += 1
                ranks[length].append(rank + k)
        assert taken.max() == 1 and taken.sum() == sum(k * n for k, n in counts.items())
        assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())


def test_packed_pieces_hold_all_ids(spark):
    docs = frame(spark, rows() + rows()[:2]).withColumnRenamed("lang", "offset")
    packed = pack_documents(spark, docs).toPandas()
    encoder, expected = WordTokenizer(tokenizer_file("word_bpe_49k.json")), []
    for doc_id, text, *_ in rows() + rows()[:2]:
        ids = whole(encoder, text) + bytes(4)
        expected += [(doc_id, k // 8192, k // 4, len(ids[k:k + 8192]) // 4, zlib.crc32(ids[k:k + 8192])) for k in range(0, len(ids), 8192)]
    assert sorted(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(expected)
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 2048
    assert pack_documents(spark, frame(spark, [])).count() == 0


def test_every_prefix_of_the_packed_mix_has_its_share_of_each_source(spark):
    rng = random.Random(13)
    data = [(i, words(rng, 5 if i % 2 else 30), "x", "ab"[i % 2], 0) for i in range(6000)]
    mixed = WorkFolder(spark, "test").store(corpus_pipeline.mix(spark, frame(spark, data), "").coalesce(1))
    packed = corpus_pipeline.pack(spark, mixed, "").toPandas().sort_values(["sequence_id", "offset"])
    ahead = np.cumsum(1 - 2 * (packed.doc_id.to_numpy() % 2))  # documents of "a" minus those of "b"
    assert len(packed) == 6000 and abs(ahead).max() <= 64 * (corpus_pipeline.SLOTS_PER_WINDOW // 2 + 1)
