"""Chunked encoding against the tokenizers library on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordloom.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.tokenizer_path())


def made_up_texts():
    """Made-up texts with odd white space, shared passages and special tokens."""
    rng = random.Random(4)
    bits = ["the", "Über", "don't", "12345", "漢字", "é", "!!!", " ", "　", "<|endoftext|>", "a" * 50, "😀", "x ", "\x1c", "loser"]
    gaps = [" ", "  ", "\n", "\n\n", "\t", " \n ", "\r\n", " \n\n"]
    passage = "".join(rng.choice(bits) + rng.choice(gaps) for _ in range(600))
    texts = [None, "", " ", "\n\n", "word", "a" * 3000, " " * 999]
    for _ in range(30):
        text = "".join(rng.choice(bits) + rng.choice(gaps) for _ in range(rng.randrange(900)))
        texts += [text, passage + text, text + passage]
    return [*texts, *texts[-5:]]


def test_ids_and_text_equal_the_library(spark, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK_WORDS", 16)
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS digest", "'z' AS ids")
    df = df.union(df.where("doc_id % 3 = 1")).repartition(4)
    path = byte_pairs.tokenizer_path()
    found = byte_pairs.decode(byte_pairs.encode(df, path), path).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].text == library.decode(ids, skip_special_tokens=False)


def test_every_cut_can_be_joined(library):
    """Chunks cut after every single word still join to the library's ids."""
    with open(byte_pairs.tokenizer_path(), encoding="utf-8") as file:
        coder = byte_pairs.BytePairs(file.read())
    for text in made_up_texts()[7:20]:
        data = np.frombuffer(text.encode(), np.uint8)
        space = (data == 32) | (data == 10)
        cuts = [0, *(np.flatnonzero(space[1:] & ~space[:-1]) + 1).tolist(), len(data)]
        parts = [coder.encode(text.encode()[a:b].decode()) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
        assert byte_pairs.join_chunks(coder, parts).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    path = byte_pairs.tokenizer_path()
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
