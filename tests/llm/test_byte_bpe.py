"""Made-up words stand in for prose in these tests."""

import os
import random

import numpy as np
import tiktoken

from spendlens.llm import byte_bpe
from spendlens.llm.byte_bpe import RANK_FILE, encode_documents, read_ranks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts():
    rng = random.Random(8)
    syllables = ["the", "ing", "ñu", "ß", "é", "on", "er", "st", "a", "aa", "中文", "привет", "12", "7", "'s", "***", " ", "  ", "\n", "\t\n", " ", "\u0085", "\x1c", "😀", "é", "<|endoftext|>"]
    out = ["", "a", " ", "  \n ", "a" * 3000, "ab" * 501, "ha" * 7 + " " + "ha" * 8, "I'll we've it's 'tis", "\x00\x1c\x1f x\x1cy"]
    out += ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 200))) for _ in range(150)]
    return out + [" ".join("".join(rng.choice("aeiounstrlmdh") for _ in range(rng.randint(1, 14))) for _ in range(400)) for _ in range(20)]


def test_equals_the_reference_tokenizer_and_decodes_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as f:
        own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    rows = [*enumerate(texts()), (7777, None)]
    out = encode_documents(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int")).collect()
    assert len(out) == len(rows)
    by_id = dict(rows)
    for r in out:
        text = by_id[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(text), text[:80]
        assert bytes(r.decoded) == text.encode() and r.n_tokens == len(r.ids) // 4


def test_forgetting_words_changes_nothing(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        vocabulary = byte_bpe.Vocabulary(read_ranks(f.read()))
    once = list(vocabulary.encode(texts()))
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 10)
    assert [x for t in texts() for x in vocabulary.encode([t])] == once


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
