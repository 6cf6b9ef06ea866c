"""BPE against the tokenizers library; the texts are made up, some of them deliberately odd."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apledger.llm import bpe
from apledger.llm.bpe import WordBpe, encode_and_decode

ODD = ["<|startoftext|>", "<|endoftext|>", "<|endoftext", "'ll", "'S", "aaaaaaa", "ΑΣ ", "İ", "é", "ẛ̣", "\x1c", "\x85",
       "　", "１²½", "中文", "😀‍", " ", "\n", "\x00", "hello", "World", "don't", "!!!", "123"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both(path):
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read()), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(ODD), max_size=12).map("".join), st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=20)))
def test_same_ids_and_text_as_the_library(both, text):
    own, library = both
    ids = own.encode([text])[0]
    want = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_many_texts_at_once_and_after_forgetting(both, monkeypatch):
    own, library = both
    texts = ["".join(np.random.default_rng(n).choice(ODD, 30)) for n in range(50)]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    assert [i.tolist() for i in own.encode(texts)] == want
    assert [i.tolist() for i in own.encode(texts)] == want


def test_whole_table(spark, path, both):
    texts = [None, "", " \n", "word " * 20_000, "x" * 100_000, "same", "same"]
    data = spark.createDataFrame([(i, t, "other", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    got = {r.doc_id: r for r in encode_and_decode(data, "doc_id", "text", path).collect()}
    for i, text in enumerate(texts):
        want = both[1].encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].decoded == both[1].decode(want, skip_special_tokens=False)
    assert encode_and_decode(data.limit(0), "doc_id", "text", path).count() == 0
