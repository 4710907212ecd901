"""Counts of the compiled transducer against the tokenizer library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.token_counts import TokenCounter, count_tokens, read_vocabulary, token_counts_job

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY, COUNTER = Tokenizer.from_file(PATH), TokenCounter(*read_vocabulary(PATH), max_states=3000, max_pieces=500)


def expected(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("abcdehinorst ' "), st.text("the ing-=_ \n\t1234"), st.text("éäüß 日本😀  ")))
def test_any_text(text):
    assert COUNTER.count(text) == expected(text)


def test_vocabulary_pieces_joined():
    rng, words = random.Random(1), [t for t in LIBRARY.get_vocab() if t.isascii() and t.isalpha()]
    for _ in range(3000):
        text = "".join(rng.sample(words, rng.randint(1, 6)))
        assert COUNTER.count(text) == expected(text), text


@pytest.mark.parametrize("text", ["", "<|endoftext|>", "a<|endoftext|> <|endoftext|>b", "<|endoftext", " " * 5000, "-" * 5000 + "a" * 3000, "ab" * 20000, "'s's 'll\r\n\n x"])
def test_special_and_long(text):
    assert COUNTER.count(text) == expected(text)


def test_job(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = token_counts_job(spark, sf001).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        i: (len(t.encode()), expected(t), expected(t) > 512) for i, t in texts.items()} and len(got) == len(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 5), (1, "", 5), (1, "a b", 5), (1, "a b", 5)], "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in count_tokens(docs, PATH).collect()) == [0, 0, 2, 2]
    assert count_tokens(docs.where("false"), PATH).count() == 0
