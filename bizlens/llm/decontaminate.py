"""Benchmark items that a document contains.

A test item is short and a document can be long, so their sets of word shingles are hardly alike
even when the document holds the whole item. Items are therefore grouped by size, the number of
their distinct shingles, and each group is sought in windows of twice its size, slid over the
document by half a window. A window that holds an item shares a good part of its shingles, so at
least one of 64 MinHash values agrees. Every candidate is then checked by exact containment.

An item with fewer words than a shingle is sought as one shingle of its own length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.storage import store
from bizlens.llm.texts import mix, text_bytes, word_hashes

#: An agreement on any one counts; at a containment of 0.8 the chance that none agrees is 1 in a million.
HASHES = 64
#: Items sought in one pass over the documents.
ITEMS = 10_000
#: Letters and digits form words; ASCII punctuation and white space separate them.
_CLASSES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
NONE = np.uint64(2**64 - 1)


def shingles(text: str, words: int) -> set[bytes]:
    """The distinct word shingles of a lower-cased text; a shorter text is one shingle."""
    own = _WORD.findall(text.encode())
    return {b" ".join(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word position of lower-cased texts, and n + 1 offsets.

    It stands for the shingle that starts there; the last positions of a text have none.
    """
    single, offsets = word_hashes(*text_bytes(texts), _CLASSES)
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(single))  # words up to the text's end
    out = np.zeros(len(single), np.uint64)
    for i in range(words):
        part = np.zeros(len(single), np.uint64)
        part[:max(0, len(single) - i)] = single[i:]
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, part, np.uint64(0))
    first = np.zeros(len(single), bool)
    first[offsets[:-1][sizes > 0]] = True
    return np.where((left >= words) | first, mix(out), NONE), offsets


class ItemIndex:
    """MinHash values of the items, by size group, and hashes of those shorter than a shingle."""

    def __init__(self, ids: list[int], texts: list[str], words: int):
        self.words, self.ids = words, ids
        self.shingles = [shingles(t, words) for t in texts]
        hashes, offsets = shingle_hashes(pa.array(texts, pa.string()), words)
        self.widths = [min(words, len(_WORD.findall(t.encode()))) for t in texts]
        self.groups: dict[int, list] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in range(len(ids)):
            if 0 < self.widths[i] < words:
                only = shingle_hashes(pa.array([texts[i]], pa.string()), self.widths[i])[0][0]
                self.short.setdefault(self.widths[i], {}).setdefault(int(only), []).append(i)
                continue
            own = np.unique(hashes[offsets[i]:offsets[i + 1]])
            own = own[own != NONE]
            if len(own):
                size = 1 << (len(own) - 1).bit_length()
                self.groups.setdefault(size, []).append((i, [int((own * f).min()) for f in _FACTORS]))
        for size, group in self.groups.items():
            members = np.array([i for i, _ in group])
            values = np.array([v for _, v in group], np.uint64).T
            order = np.argsort(values, axis=1)
            maybe = np.zeros((HASHES, 1 << 16), bool)
            maybe[np.arange(HASHES)[:, None], values & np.uint64(0xFFFF)] = True
            self.groups[size] = (members[order], np.take_along_axis(values, order, 1), maybe)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first, end) for each item that a window of positions [first, end) may hold."""
        if not self.groups or not len(hashes):
            return
        least, most = min(self.groups), max(self.groups)
        padded = np.full(-(-len(hashes) // most) * most, NONE)
        padded[:len(hashes)] = hashes
        void = padded == NONE
        found = set()
        for j, factor in enumerate(_FACTORS):
            values = padded * factor
            values[void] = NONE
            size, block = least, values.reshape(-1, least).min(1)
            while True:
                if size in self.groups:
                    members, minima, maybe = self.groups[size]
                    window = np.minimum(block, np.append(block[1:], NONE))
                    for w in np.flatnonzero(maybe[j][window & np.uint64(0xFFFF)]):
                        a, b = (np.searchsorted(minima[j], window[w], side) for side in ("left", "right"))
                        found.update((int(i), int(w) * size, (int(w) + 2) * size) for i in members[j][a:b])
                if size == most:
                    break
                size, block = size * 2, block.reshape(-1, 2).min(1)
        yield from found

    def short_candidates(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """(text, item) for each item shorter than a shingle that a lower-cased text may hold."""
        for width, items in self.short.items():
            hashes, offsets = shingle_hashes(texts, width)
            at = np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64)))
            owner = np.searchsorted(offsets, at, "right") - 1
            for text, value in set(zip(owner.tolist(), hashes[at].tolist())):
                yield from ((text, i) for i in items[value])


def find_items(documents: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose shingles it contains.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct ``words``-word
    shingles that occur in the document, where it reaches the bound. Case and ASCII punctuation are
    ignored. An item of fewer words is a single shingle of its own length, which a document contains
    wherever those words stand in a row. Items or documents without words, or without an id, match
    nothing; repeated rows give repeated pairs.

    The documents are read once for each ``ITEMS`` items; only that many are held by Spark's driver
    and travel to the tasks. With more items than that, each pass is stored before the next begins.
    """
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("bigint"), F.lower(F.col("text").cast("string")).alias("text")
    )
    passes = max(1, math.ceil(usable.count() / ITEMS))
    rows = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    out = None
    for n in range(passes):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).toArrow()
        found = _find(rows, own["item_id"].to_pylist(), own["text"].to_pylist(), words, containment)
        if passes > 1:
            found = store(found, "found-items")
        out = found if out is None else out.union(found)
    return out


def _find(documents: DataFrame, ids: list[int], texts: list[str], words: int, containment: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, pc.utf8_lower(pa.array(texts, pa.string())).to_pylist(), words)
        for batch in batches:
            for at in range(0, len(batch), 200):
                piece = batch.slice(at, 200)
                lowered = pc.utf8_lower(piece["text"])
                hashes, offsets = shingle_hashes(lowered, words)
                pairs = {(doc, index.widths[item], item) for doc, item in index.short_candidates(lowered)}
                for item, start, end in index.candidates(hashes):
                    a, b = np.searchsorted(offsets, (start, min(end, len(hashes)) - 1), "right") - 1
                    pairs.update((doc, words, item) for doc in range(a, b + 1))
                own: dict[tuple[int, int], set[bytes]] = {}
                rows = []
                for doc, width, item in sorted(pairs):
                    if (doc, width) not in own:
                        own = {(doc, width): shingles(lowered[doc].as_py(), width)}
                    share = len(own[doc, width] & index.shingles[item]) / len(index.shingles[item])
                    if share >= containment:
                        rows.append((piece["doc_id"][doc].as_py(), ids[item], share))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                        ["doc_id", "item_id", "containment"],
                    )

    return documents.mapInArrow(run, "doc_id bigint, item_id bigint, containment double")
