"""Texts are made up, with copies, characters of many scripts and the tokenizers' own marks."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from spendlens.llm.exchange import BLOCK_BYTES
from spendlens.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_tokenizers

SCHEMA = "doc_id long, text string"
FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_bytes(pieces, i):
    return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()


def by_hand(rows):
    """Every pair of tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    aligned, counts = [], Counter()
    for _, text in rows:
        links, groups = [], []
        own = (" " + text).encode() if text else b""
        b = pieces.encode(text) if text else []
        if b"".join(piece_bytes(pieces, i) for i in b) != own:
            own, b = b"", []
        a = byte_level.encode(own.decode(), add_special_tokens=False).ids
        spans = []
        for ids, size in ((a, lambda i: len(byte_level.id_to_token(i))), (b, lambda i: len(piece_bytes(pieces, i)))):
            at, found = 0, []
            for i in ids:
                found.append((at, at + size(i), i))
                at += size(i)
            spans.append(found)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        low = 0
        for cut in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
            groups.append("|".join(",".join(str(x[2]) for x in side if low < x[1] <= cut) for side in spans))
            low = cut
        counts.update(links)
        aligned.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (na, nb, len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for na, nb, g, links in aligned
    ]


def test_equals_comparing_all_tokens(spark):
    rng = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "é", "ß", "漢字", "🙂", "1999", "!!", "<|endoftext|>", "</s>", "don't", "\t", "Ünder", " ", "क"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "a", "x" * 700, "a▁b", "\x00 nul", *texts[:9], *[texts[3]] * 20]
    rows = list(enumerate(texts))
    out = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    found = {r.doc_id: tuple(r[c] for c in FIELDS) for r in out}
    assert len(out) == len(rows)
    for (i, text), expected in zip(rows, by_hand(rows)):
        assert found[i] == expected, repr(text)


def test_counts_add_up_over_blocks(spark):
    """Each text fills a block of its own, so the counts meet only in the totals."""
    texts = [f"{word} and so on. " * (BLOCK_BYTES // 18) for word in ("some", "other")]
    out = {r.doc_id: r for r in align_tokenizers(spark.createDataFrame([*enumerate(texts), (2, "and")], SCHEMA)).collect()}
    (one,) = by_hand([(2, "and")])
    assert out[2].n_links == one[3] == 1
    assert out[2].count_sum == 2 * (BLOCK_BYTES // 18) + 1


def test_null_keys_clashing_columns_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b", 1, 2), (None, "a b", 3, 4)], "doc_id long, text string, n_a int, text_id int")
    assert [(r.doc_id, r.n_a) for r in align_tokenizers(rows).collect()] == [(None, 2)] * 2
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
