"""Token counts of whole texts under a unigram model, without writing any tokens.

A word's best segmentation is the one whose pieces have the highest total log-probability. The
distinct words are put in a trie, and the best score of each prefix is computed once for all words
that share it, one trie level at a time. The token count at a word's last node is the word's count.
Very long words, which share little with others, are walked by themselves.

Vocabulary files with merge ranks hold no probabilities, so these are derived from the ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words a worker remembers before it starts anew, and words put in one trie.
REMEMBERED, TRIE_WORDS = 1_000_000, 100_000
#: Characters from which on a word is walked by itself, and characters walked at a time.
LONG_WORD, WALKED = 200, 100_000
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_START = "▁"


def piece_scores(model_file: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of a model file's pieces, and that of a single byte.

    The file ranks its pieces by frequency, so their probabilities follow from Zipf's law. A byte
    stands in for a character without a piece and is as likely as the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    order = sorted(plain, key=lambda i: (-model.get_score(i), i))
    total = np.log((1 / np.arange(1, len(order) + 1)).sum())
    return {model.id_to_piece(i): -np.log(r) - total for r, i in enumerate(order, 1)}, -np.log(len(order) + 1) - total


class UnigramCounter:
    def __init__(self, model_file: str):
        pieces, self.byte_score = piece_scores(model_file)
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(pieces.values()))[order]
        self.maybe = np.zeros(1 << 22, bool)  # most strings are no piece; one look here shows it
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.known: dict[str, int] = {"": 0}

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
        return h

    def _score(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each string by its hash; minus infinity if it is no piece."""
        out = np.full(len(hashes), -np.inf)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[likely]
        out[likely[hit]] = self.scores[at[hit]]
        return out

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; equally good segmentations give the one with the shortest last piece."""
        lengths = np.array([len(w) + 1 for w in words])
        letters = np.frombuffer((WORD_START + WORD_START.join(words)).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        # Each level keeps its last ``longest`` ancestors: their best scores, counts, and the hash of
        # the string that leads from each of them to the node.
        score, tokens = np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        strings = np.zeros((1, 1), np.uint64)
        alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            keys, first, node = np.unique(
                (node << 32) | letters[starts[alive] + depth], return_index=True, return_inverse=True
            )
            parent, letter = keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint64)
            strings = strings[parent] * BASE + (letter + np.uint64(1))[:, None]
            options = score[parent] + np.stack([self._score(column) for column in strings.T], 1)
            size = 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000)  # bytes of the letter
            spelled = score[parent, 0] + size * self.byte_score
            best = options.argmax(1)
            rows = np.arange(len(keys))
            by_bytes = options[rows, best] < spelled
            new_score = np.where(by_bytes, spelled, options[rows, best])
            new_tokens = np.where(by_bytes, tokens[parent, 0] + size, tokens[parent, best] + 1)
            keep = self.longest - 1
            score = np.concatenate([new_score[:, None], score[parent][:, :keep]], 1)
            tokens = np.concatenate([new_tokens[:, None], tokens[parent][:, :keep]], 1)
            strings = np.concatenate([np.zeros((len(keys), 1), np.uint64), strings[:, :keep]], 1)
            ended = lengths[alive] == depth + 1
            counts[alive[ended]] = new_tokens[node[ended]]
            alive, node = alive[~ended], node[~ended]
        return counts

    def count_long(self, word: str) -> int:
        """The same for a single word of any length, in time in proportion to it.

        The pieces that end at each character are looked up for many characters at once.
        """
        letters = np.frombuffer((WORD_START + word).encode("utf-32-le"), np.uint32)
        best, reach = [(0.0, 0)], self.longest  # score and tokens of the last prefixes
        byte = float(self.byte_score)
        for at in range(0, len(letters), WALKED):
            own = letters[at:at + WALKED]
            before = letters[max(0, at - reach + 1):at]
            values = np.concatenate([np.zeros(reach - 1 - len(before), np.uint64), before + np.uint64(1), own + np.uint64(1)])
            strings, power, found = np.zeros(len(own), np.uint64), np.ones(1, np.uint64), []
            for size in range(1, reach + 1):
                strings = strings + values[reach - size:reach - size + len(own)] * power
                power = power * BASE
                score = self._score(strings)
                ends = np.flatnonzero((score > -np.inf) & (np.arange(at, at + len(own)) + 1 >= size))
                found.append((ends, np.full(len(ends), size), score[ends]))
            ends, sizes, scores = map(np.concatenate, zip(*found))
            order = np.lexsort([sizes, ends])
            pieces = list(zip(sizes[order].tolist(), scores[order].tolist()))
            bounds = np.searchsorted(ends[order], np.arange(len(own) + 1)).tolist()
            widths = (1 + (own >= 0x80) + (own >= 0x800) + (own >= 0x10000)).tolist()
            for width, first, last in zip(widths, bounds, bounds[1:]):
                top, tokens = -np.inf, 0
                for size, score in pieces[first:last]:
                    if best[-size][0] + score > top:
                        top, tokens = best[-size][0] + score, best[-size][1] + 1
                spelled = best[-1][0] + width * byte
                best.append((spelled, best[-1][1] + width) if top < spelled else (top, tokens))
            del best[:-reach]
        return best[-1][1]

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words and tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.known = {"": 0}
        words = pc.utf8_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        new = sorted(w for w in names if len(w) < LONG_WORD and w not in self.known)
        for at in range(0, len(new), TRIE_WORDS):
            part = new[at:at + TRIE_WORDS]
            self.known.update(zip(part, self.count(part).tolist()))
        table = np.array([self.known[w] if len(w) < LONG_WORD else self.count_long(w) for w in names], np.int64)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        each = np.append(0, np.cumsum(table[coded.indices.to_numpy()]))
        filled = np.append(0, np.cumsum(table[coded.indices.to_numpy()] > 0))
        return np.diff(filled[offsets]), np.diff(each[offsets])


@lru_cache(maxsize=1)
def counter(model_file: str) -> UnigramCounter:
    """One counter per worker process, so that it remembers words between tasks."""
    return UnigramCounter(model_file)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text.

    Words are separated by white space, which has no tokens of its own. A NULL or blank text has
    none. ``model_file`` is a vocabulary that every worker can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens = counter(model_file).count_texts(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")
