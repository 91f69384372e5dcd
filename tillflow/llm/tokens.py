"""Fast token ids of whole texts, for tokenizers that never join text across white space.

Byte-pair tokenizers split a text at white space before they merge anything, so
the ids of a text are the ids of its words one after another.  ``WordTokenizer``
encodes each distinct word once per worker process and looks up the rest; the ids
equal those of encoding the text in one piece.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white character before it, or the white characters before that one.
CHUNK = re.compile(f"[{WHITE}]+(?![^{WHITE}])|[{WHITE}]?[^{WHITE}]+")
SPACED_WORD = re.compile(f"[ \n][^{WHITE}]+", re.DOTALL)
#: Starts a part that is to be taken as it stands; other parts lack the space before them.
LITERAL = "\0"
WORDS_AT_ONCE = 50


class WordTokenizer:
    """Encodes texts by their words, remembering the ids of distinct words.

    After ``max_words`` words a new memory begins, and words that come up again move over from the last one,
    so frequent words are encoded once and rare ones are forgotten.
    Ids are unsigned 32-bit little-endian integers.  A text that spells a special token, such as
    ``<|endoftext|>``, is encoded in one piece, so that token gets its own id.
    """

    def __init__(self, path: str, max_words: int = 750_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.known: dict[str, bytes | None] = {}
        self.earlier: dict[str, bytes | None] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self.known) > self.max_words:
            self.known, self.earlier = {}, self.known
        parts = [(LITERAL + (t or "")).replace("\n", " \n").split(" ") for t in texts]
        self._learn(set().union(*parts).difference(self.known))
        out = []
        for text, own in zip(texts, parts):
            try:
                if any(s in (text or "") for s in self.special):
                    out.append(self._ids(text))
                    continue
                if LITERAL in (text or ""):
                    raise TypeError
                out.append(b"".join(map(self.known.__getitem__, own)))
            except TypeError:  # white space in a row: cut before the last white character
                own = [LITERAL + c for c in CHUNK.findall(text)]
                self._learn(set(own).difference(self.known))
                out.append(b"".join(map(self.known.__getitem__, own)))
        return out

    def _learn(self, parts: set[str]) -> None:
        spaced, chunks = [], []
        for part in parts:
            if part in self.earlier:
                self.known[part] = self.earlier[part]
            elif part[:1] == LITERAL:
                self.known[part] = self._ids(part[1:])
            elif SPACED_WORD.match(chunk := part if part[:1] == "\n" else " " + part):
                spaced.append(part)
                chunks.append(chunk)
            else:
                self.known[part] = None
        for i in range(0, len(chunks), WORDS_AT_ONCE):
            self.known.update(zip(spaced[i:i + WORDS_AT_ONCE], self._encode_words(chunks[i:i + WORDS_AT_ONCE])))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that are encoded as one text and told apart by where their tokens start."""
        found = self.tokenizer.encode("".join(chunks), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        ends = 4 * np.searchsorted(starts, np.cumsum([len(c) for c in chunks]))
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for a file; its memory of words lasts across tasks."""
    return WordTokenizer(path)
