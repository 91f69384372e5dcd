"""Made-up documents for the tests: invented words, exact and near copies, and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def rows(seed=1):
    rng = random.Random(seed)
    texts = ["\n".join(words(rng, rng.randint(5, 20)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += texts[:5] + [texts[5] + " " + words(rng, 2), texts[6].replace(" ", "  ", 1), texts[7].upper()]
    texts += [None, "", " \t\n", "one", "\n\n", "ab " * 3000, words(rng, 6000), "été \U0001f600　end\r\n"]
    return [(i, t, "en", "abc"[i % 7 % 3] if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
