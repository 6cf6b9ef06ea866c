"""Token counts against the Unigram model of the tokenizers library, on made-up texts."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from apledger.llm import tokencount
from apledger.llm.tokencount import UnigramCounter, count_tokens, ranked_pieces

TIES = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("aa", -2.0), ("ab", -2.0), ("▁a", -3.0), ("aab", -3.0), ("bb", -1.5), ("é", -4.0)]


def library(pieces):
    tokenizer = Tokenizer(models.Unigram([("<none>", min(s for _, s in pieces))] + pieces, unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    return tokenizer


@pytest.fixture(scope="module")
def pieces():
    return ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@settings(max_examples=600, deadline=None)
@given(st.text("aabbé▁xyz \n", max_size=25))
def test_ties_and_unknown_characters(text):
    assert UnigramCounter(TIES).text(text) == len(library(TIES).encode(text).ids)


def test_public_vocabulary(pieces, monkeypatch):
    rnd = random.Random(3)
    counter, tokenizer = UnigramCounter(pieces), library(pieces)
    monkeypatch.setattr(tokencount, "REMEMBERED", 5)
    for _ in range(800):
        text = "".join(rnd.choices(["the", "token", "ing", " ", " ", "é", "中", "😀", "x", "Q", "!!", "1"], k=30))
        assert counter.text(text) == len(tokenizer.encode(text).ids)


def test_whole_table(spark, pieces):
    texts = [None, "", " \n ", "x\x1cy \x1f z", "same words", "same words", "word " * 50_000, "z" * 30_000]
    data = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(data, "doc_id", "text", pieces).collect()}
    assert got == {i: len(library(pieces).encode(t or "").ids) for i, t in enumerate(texts)}
    assert count_tokens(data.limit(0), "doc_id", "text", pieces).count() == 0
