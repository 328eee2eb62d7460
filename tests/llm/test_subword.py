"""Token ids of odd texts against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bizlens.llm import token_files
from bizlens.llm.subword import SubwordEncoder

PARTS = ["a", "Bo", "é", "é", "ß", "İ", "Σ", "漢", "7", "'s", "'", ".", ",!", "***", ")\"", "<", "Ġ", "<|endoftext|>"]
SPACES = [" ", " ", "\n", "\n", "\r", "\t", " ", "\u0085", "\x1c"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder, rnd = Tokenizer.from_file(path), SubwordEncoder(path), random.Random(5)
    texts = ["".join(rnd.choices(PARTS + SPACES, k=rnd.randint(0, 14))) for _ in range(5000)]
    texts += [None, "", " ", "\n", "a ", " a", "a\n", "\na", "end.\nNext line\n\nand more", "x\n" * 5000, "word " * 5000]
    assert encoder.direct
    found = encoder.encode(pa.array(texts)[3:]) + encoder.encode(pa.array(texts)[:3])
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts[3:] + texts[:3]]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in found] == expected
    assert encoder.encode(pa.array([], pa.string())) == []


def test_texts_are_encoded_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(token_files, "ENCODED", 10)
    batch = pa.record_batch({"text": ["aaaa", None, "bbbbbb", "c", "d" * 50, "", "e" * 10, None]})
    pieces = [p["text"].to_pylist() for p in token_files._pieces(batch)]
    assert pieces == [["aaaa", None, "bbbbbb"], ["c"], ["d" * 50], ["", "e" * 10, None]]
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 10 for p in pieces)
