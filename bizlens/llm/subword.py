"""Whole texts to token ids with a public tokenizer file, one distinct word at a time."""

from __future__ import annotations

import codecs
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: White space after a space: the split at spaces would then cut a run of white space.
WIDE_SPACE = r" [\s\v\p{Z}\x{85}]"


def _byte_letters() -> str:
    """How byte-level vocabularies write bytes 0 to 255: printable ones as they are, others from 256 up."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


class SubwordEncoder:
    """Encodes texts as the tokenizer file would, without adding special tokens.

    Token boundaries always fall before a space that follows other text, so a text is the sequence
    of its space-separated words, and each distinct word needs encoding only once. The same holds for
    single line breaks between words. Plain words of letters go straight to the file's model; all else
    takes its full pipeline. A tokenizer for which these shortcuts give other ids on a few sample
    words goes without them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kind = self.dtype.char
        self.known: dict[str, bytes] = {}  # words after a space
        self.openings: dict[str, bytes] = {}  # words at the start of a text or line
        self.letters = _byte_letters()
        normal = self.tokenizer.normalizer
        self.lowers = normal is not None and normal.normalize_str("A") == "a"
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a") if self.tokenizer.pre_tokenizer else [("?", 0)]
        self.lead = pieces[0][0][:-1]
        self.direct = True
        for sample in ("word", "Wörter,", "Été", "niño!?", "quote\"),", "it'", "UPPER", "a", "line.\nNext", "Zeile\nÜber\n'7"):
            for space in (" ", ""):
                self.direct = self.direct and self._word(sample, space) == self._full(space + sample)
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.openings.clear()

    def _full(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, space: str = " ") -> bytes:
        """Ids of a word that follows ``space``, which is empty at the start of a line."""
        stem = word.rstrip(string.punctuation)
        plain = stem.lower() if self.lowers else stem
        if not self.direct:
            return self._full(space + word)
        if plain.isalpha() and (stem.isascii() or "Σ" not in stem and unicodedata.is_normalized("NFC", stem)):
            if len(stem) < len(word):
                return self._known(stem, space) + self._mark(word[len(stem):])
            if not plain.isascii():
                plain = codecs.charmap_decode(plain.encode(), "strict", self.letters)[0]
            lead = self.lead if space else ""
            return array(self.kind, [t.id for t in self.tokenizer.model.tokenize(lead + plain)]).tobytes()
        lines = word.split("\n")
        if len(lines) > 1 and all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
            return self._mark("\n").join([self._known(lines[0], space), *(self._known(x, "") for x in lines[1:])])
        return self._full(space + word)

    @lru_cache(maxsize=4096)
    def _mark(self, mark: str) -> bytes:
        """Ids of punctuation or a line break that follows a word."""
        return self._full(mark)

    def _known(self, word: str, space: str = " ") -> bytes:
        known = self.known if space else self.openings
        ids = known.get(word)
        if ids is None:
            ids = known[word] = self._word(word, space)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``; none for a NULL."""
        if len(self.known) + len(self.openings) > REMEMBERED:
            self._forget()
        if not len(texts):
            return []
        texts = texts.fill_null("")
        words = pc.split_pattern(texts, " ")  # at least one word each, which can be empty
        coded = words.flatten().dictionary_encode()
        names, known = coded.dictionary.to_pylist(), self.known
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        codes = coded.indices.to_numpy().copy()
        opening = [self._known(names[c], "") for c in codes[starts[:-1]]]
        codes[starts[:-1]] = np.arange(len(names), len(names) + len(texts))
        table = pa.array([known.get(w) or self._known(w) for w in names] + opening, pa.large_binary())
        _, offsets, ids = table.take(pa.array(codes)).buffers()
        places = np.frombuffer(offsets, np.int64)[starts].tolist()
        ids = memoryview(ids or b"")
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_pylist()
        return [
            self._full(texts[i].as_py()) if is_wide else ids[places[i]:places[i + 1]].tobytes()
            for i, is_wide in enumerate(wide)
        ]


@lru_cache(maxsize=2)
def encoder(path: str) -> SubwordEncoder:
    """One encoder per worker process and file, so that it remembers words between tasks."""
    return SubwordEncoder(path)
