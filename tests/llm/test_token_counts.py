"""Token counts against the tokenizers library applied to whole texts."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from txnrisk.llm import token_counts


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def made_up_texts(count, most):
    """Random strings of words, white space, signs and special tokens, made up for the test."""
    parts = ["word", "it's", " ", "  ", "\n", "\x1c", "é", "漢字", "😀", "<|endoftext|>", "12", "!?", "\t", "_", "a", "　", "\x85", "\r\n"]
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(0, most))) for _ in range(count)]


def test_pieces_add_up_to_the_whole_text(definition):
    tokenizer = token_counts.load_tokenizer(definition)
    texts = made_up_texts(5000, 14)
    assert token_counts.PieceCounter(tokenizer).count(texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_chunks_of_long_texts_add_up(spark, odd_docs, definition):
    tokenizer = token_counts.load_tokenizer(definition)
    # One word longer than every overlap, and special tokens over the ends of chunks.
    texts = [*made_up_texts(150, 400), "a" * 3000, "<|endoftext|>" * 300, None]
    docs = spark.createDataFrame([(i % 100, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    for rows, chunk, overlap in ((docs, 200, 40), (docs, 64, 32), (odd_docs, token_counts.CHUNK, token_counts.OVERLAP)):
        counted = token_counts.count_tokens(rows, definition, chunk, overlap).collect()
        expected = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in rows.collect())
        assert Counter(map(tuple, counted)) == expected
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.load_tokenizer((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text())
