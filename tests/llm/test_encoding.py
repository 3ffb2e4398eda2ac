"""Token ids against the tokenizer itself, text by text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteoflux.llm import encoding

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = ["a", "the", "'re", "'", "'s", " ", "  ", "\n", "\t", "\xa0", " ", "é", "😀", "12", "!", "...", "<|endoftext|>", "<|endof", "text|>", "Word", "ñ", "\r\n", "\0", "|>"]


def _odd_texts():
    """Made-up texts with much that tokens depend on: white space, apostrophes, special tokens, long runs."""
    draw = random.Random(3)
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(3_000))) for _ in range(60)]
    return [*texts, "", "x" * 5_000, " " * 3_000, "\n" * 3_000, "<|endoftext|>", "<|endoftext|>" * 300, "ab " * 4_000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_leave_no_trace(plain, monkeypatch):
    monkeypatch.setattr(encoding, "CHUNK", 32)
    monkeypatch.setattr(encoding, "APART", 2)
    texts = _odd_texts()
    ids, firsts = encoding.encode_texts([text.encode() for text in texts], encoding.load_vocabulary(FILE), {})
    assert len(encoding.Chunks([text.encode() for text in texts], None).starts) > 5 * len(texts)
    for text, start, end in zip(texts, firsts, firsts[1:], strict=False):
        assert ids[start:end].tolist() == plain(text), text[:80]


def test_documents_and_back(spark, plain):
    shared = "".join(random.Random(1).choices([*"etaoin shrdlu", " ", " the"], k=6_000))
    texts = [*_odd_texts(), *(f"{number} {shared} {number}" for number in range(900)), None]
    rows = [(number, text) for number, text in enumerate(texts)] + [(None, "no id"), (5, texts[5]), (5, texts[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = encoding.encode_documents(table.selectExpr("*", "1 AS block", "2 AS ids"), FILE)
    found = encoding.decode_documents(encoded, FILE).collect()
    assert sorted((row.doc_id or -1, row.text) for row in found) == sorted((number or -1, text or "") for number, text in rows)
    for row in found[::7]:
        assert np.frombuffer(row.ids, "<u4").tolist() == plain(row.text)


def test_no_documents(spark):
    assert encoding.encode_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
