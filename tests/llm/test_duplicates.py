"""Near duplicates, repeated line blocks and passages against brute force."""

import re
from collections import Counter

from tests.llm.corpus import frame, rows, words
from tillflow.llm import near_duplicates as near_duplicates_module
from tillflow.llm.line_chunks import remove_repeated_chunks
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.passages import remove_passages, repeated_passages


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())


def brute_components(data):
    sets, group = {i: shingles(t) for i, t in data}, {i: i for i, _ in data}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_match_brute_force(spark):
    import random
    rng = random.Random(3)
    data = [(r[0], r[1]) for r in rows()]
    centre = words(rng, 60).split()
    for i in range(100, 125):  # variants of one text, most of them linked through the original only
        own = list(centre)
        for k in rng.sample(range(60), 3):
            own[k] = words(rng, 1)
        data.append((i, " ".join(own)))
    data.append((99, " ".join(centre)))
    docs = frame(spark, [(i, t, None, None, 0) for i, t in data]).withColumnRenamed("lang", "node")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert found == brute_components(data)


def test_links_that_no_centre_has_are_found_in_blocks(spark, monkeypatch):
    import random
    monkeypatch.setattr(near_duplicates_module, "STARS", 1)
    monkeypatch.setattr(near_duplicates_module, "SMALL", 2)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_DOCUMENTS", 7)
    rng = random.Random(8)
    chain, data = words(rng, 80).split(), []
    for i in range(40):  # each text differs from the one before in a word or five, so that groups are chains
        for k in rng.sample(range(80), 5 if i % 8 == 0 else 1):
            chain[k] = words(rng, 1)
        data.append((i * 7 % 40, " ".join(chain)))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in near_duplicates(spark, frame(spark, [(i, t, "x", "s", 0) for i, t in data])).collect()}
    assert found == brute_components(data)


def test_wider_shingles_part_texts_that_word_pairs_link(spark):
    import random

    import corpus_pipeline
    text = words(random.Random(9), 200).split()
    other = [w + "x" if i % 20 == 10 else w for i, w in enumerate(text)]  # 10 changed words: 0.82 at two words, 0.6 at five
    docs = frame(spark, [(i, " ".join(t), "x", "s", 0) for i, t in enumerate((text, other, text))])
    assert [r.doc_id for r in near_duplicates(spark, docs).where("kept").collect()] == [0]
    assert {r.doc_id for r in near_duplicates(spark, docs, width=5).where("kept").collect()} == {0, 1}
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 1}


def test_no_documents_and_null_ids(spark):
    assert near_duplicates(spark, frame(spark, [])).count() == 0
    docs = frame(spark, [(None, "a b c", "", "", 5), (1, "a b c", "", "", 5)])
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()) == [(0, None, True), (1, 1, True)]


def test_repeated_line_blocks_are_cut_after_their_first_place(spark):
    import random
    rng = random.Random(4)
    block = [words(rng, 8) for _ in range(40)]
    texts = ["\n".join([words(rng, 8)] * k + block + [words(rng, 8)]) for k in (1, 3, 2)] + [None, "", "single", "\n".join(block)]
    data = [(i, t, "x", "s", 0) for i, t in enumerate(texts)]
    cut = {r.doc_id: r for r in remove_repeated_chunks(spark, frame(spark, data)).collect()}
    assert [cut[i].text for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    for i in (1, 2, 6):
        left = cut[i].text.split("\n")
        assert len(left) + cut[i].removed_lines in (len(texts[i].split("\n")), len(texts[i].split("\n")) + (cut[i].text == ""))
        assert len(set(left) & set(block)) < 20
        assert set(texts[i].split("\n")) - set(block) <= set(left)
    assert remove_repeated_chunks(spark, frame(spark, [])).count() == 0


def test_short_repeated_blocks_go_whole_and_single_lines_stay(spark):
    import random
    rng = random.Random(10)
    pool = [words(rng, 3) for _ in range(60)] + [""]
    texts = []
    for _ in range(80):
        starts = [rng.randrange(58) for _ in range(4)]
        texts.append("\n".join(line for k in starts for line in [words(rng, 3), *pool[k:k + rng.randint(1, 3)]]))
    texts += [texts[3], "a\n\nb", "c\n\nb", "x\nx\nx", "d\n\n\ne", "A\nB", "A\nB\nC", "B\nC\nX"]
    times = Counter(pair for text in texts for pair in zip(text.split("\n"), text.split("\n")[1:]))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, gone, kept = text.split("\n"), set(), set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                gone |= {k, k + 1}
            elif times[pair] > 1 and pair != ("", ""):
                kept |= {k, k + 1}
            seen |= {pair} - {("", "")}
        gone -= kept
        expected[i] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    found = remove_repeated_chunks(spark, frame(spark, [(i, t, "x", "s", 0) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == expected
    assert expected[80] == ("", len(texts[3].split("\n")))
    assert [expected[i][0] for i in (85, 86, 87)] == ["A\nB", "B\nC", "X"]


def test_passages_are_found_inside_other_lines(spark):
    import random
    rng = random.Random(5)
    passage = ". ".join(words(rng, 12) for _ in range(6)) + "."
    texts = [f"{words(rng, 30)}. {passage} {words(rng, 30)}", words(rng, 200), f"{words(rng, 9)}.\n{passage}\n{words(rng, 9)}", None, "", "a. b."]
    docs = frame(spark, [(i, t, "x", "s", 0) for i, t in enumerate(texts)])
    found = repeated_passages(spark, docs)
    (one,) = found.collect()
    assert (one.doc_id, one.first_doc_id, one.words, texts[2][one.start:one.end].strip()) == (2, 0, 72, passage)
    kept = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert kept == dict(enumerate(texts)) | {2: texts[2][:one.start] + texts[2][one.end:]}


def test_passages_are_found_from_their_first_word_to_their_last(spark):
    """Pieces of a long text with a clause at least every 9 words, cut anywhere, against all runs of 25 words."""
    import random
    rng = random.Random(12)
    pool = [w + ("," if i % 9 == 4 else "") for i, w in enumerate(words(rng, 400).split())]
    texts = [words(rng, 30) + ".\n" + words(rng, 5) + " " + " ".join(pool) + " " + words(rng, 30)]
    for _ in range(60):
        parts = [pool[(k := rng.randrange(340)):k + rng.randint(10, 50)] for _ in range(3)]
        texts.append(" ".join(" ".join(p) + rng.choice([" ", "\n"]) + words(rng, 4) for p in parts))
    texts += ["É\u3000".join(pool[:60]), "é ".join(pool[:60]).upper(), "ab " * 90, None, " \n", texts[5], texts[6].upper()]
    seen, expected, spans_of = {}, {}, {}
    for i, text in enumerate(texts):
        spans_of[i] = [m.span() for m in re.finditer(r"[^\s.!?]+[.!?]*|[.!?]+", text or "")]
        own = [text[a:b].lower() for a, b in spans_of[i]]
        for k in range(len(own) - 24):
            if seen.setdefault(tuple(own[k:k + 25]), i) != i:
                expected.setdefault(i, set()).update(range(k, k + 25))
    found = repeated_passages(spark, frame(spark, [(i, t, "x", "s", 0) for i, t in enumerate(texts)])).collect()
    got = {}
    for r in found:
        inside = {k for k, (a, b) in enumerate(spans_of[r.doc_id]) if a >= r.start and b <= r.end}
        assert len(inside) == r.words >= 25 and r.first_doc_id < r.doc_id
        got.setdefault(r.doc_id, set()).update(inside)
    lost = {i: sorted(own - got.get(i, set())) for i, own in expected.items() if own - got.get(i, set())}
    assert not lost and len(expected) > 30, lost
    # two shorter pieces that touch may add up to a passage, so some more words can be found
    assert sum(map(len, got.values())) <= 1.02 * sum(map(len, expected.values()))
    assert repeated_passages(spark, frame(spark, [])).count() == 0


def test_repeated_and_odd_rows_have_no_passages_of_their_own(spark):
    import random
    text = ", ".join(words(random.Random(3), 8) for _ in range(6))
    data = [(1, text, "x", "s", 0)] * 2 + [(None, text, "x", "s", 0), (2, text, "x", "s", 0), (2, text, "x", "s", 0)]
    docs = frame(spark, data).selectExpr("*", "1 start", "2 words", "3 units")
    assert [(r.doc_id, r.start, r.end, r.words, r.first_doc_id) for r in repeated_passages(spark, docs).collect()] == [(2, 0, len(text), 48, 1)]
