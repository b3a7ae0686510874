"""Tests for lossless token shard round trips and wavelet matrix parity with plain arrays."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import to_multiset, documents, generate_text
from topicpulse.llm import encoding
from topicpulse.llm.corpus import get_default_tokenizer_path
from topicpulse.llm.token_shards import write_token_shards
from topicpulse.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 1), (1, 1), (512, 3), (1025, 256), (70_000, 90_000)]
)
def test_wavelet_matrix_queries_match_plain_array(length, alphabet):
    ids = np.random.default_rng(length).zipf(1.2, length) % alphabet
    matrix = WaveletMatrix(WaveletMatrix.build(ids).planes, length)
    assert list(matrix.decode()) == list(matrix.access(np.arange(length))) == list(ids)
    for token in {*ids[:8].tolist(), 0, alphabet - 1, alphabet * 2, -1}:
        assert list(matrix.occurrences(token)) == list(np.flatnonzero(ids == token))
        assert matrix.count(token, length // 3) == np.sum(ids[length // 3 :] == token)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = get_default_tokenizer_path().read_text(encoding="utf-8")
    return encoding.WordEncoder(tokenizer_json), encoding.TextEncoder(tokenizer_json)


FRAGMENTS = [*" \t\n\x0b\x1c\x85\xa0|'aZ1é́Σİ😀.", "'s", "<|endoftext|>", "word"]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_word_encoder_matches_text_encoder(encoders, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_WORDS", 20)
        word_encoded, text_encoded = (
            encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
        )
    assert list(map(list, word_encoded)) == list(map(list, text_encoded))


@settings(max_examples=300, deadline=None)
@given(
    words=st.lists(st.text(st.characters(categories=["L"]), min_size=1), max_size=20)
)
def test_word_encoder_matches_text_encoder_on_unicode_letters(encoders, words):
    word_encoded, text_encoded = (
        encoder.encode(pa.array(words, pa.string())) for encoder in encoders
    )
    assert list(map(list, word_encoded)) == list(map(list, text_encoded))


@pytest.mark.parametrize(
    ("name", "word_by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_shards_round_trip_token_ids_and_support_lookups(
    spark, tmp_path, name, word_by_word
):
    tokenizer_path = get_default_tokenizer_path().with_stem(name)
    rows = [(None, "no id"), (-5, None), (0, ""), (1, "Déjà | vu"), (1, "Déjà | vu")]
    rows += [
        (2, generate_text(0, 5000)),
        *((i, generate_text(i, 40)) for i in range(3, 40)),
    ]
    tokenizer, stream, expected = Tokenizer.from_file(str(tokenizer_path)), [], []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids

    documents_df = documents(spark, rows[::-1])
    shards = write_token_shards(
        documents_df, str(tmp_path), tokenizer_path, 2, ("doc_id",), word_by_word, 1000
    )
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 5
    assert to_multiset(shards.documents()) == to_multiset(expected)
    checksums = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected]
    assert to_multiset(shards.checksums()) == to_multiset(checksums)
    start = len(stream) - 3000
    assert to_multiset(shards.tokens(start, len(stream) + 9)) == to_multiset(
        enumerate(stream[start:], start)
    )
    assert to_multiset(shards.counts([2, stream[-2]])) == to_multiset(
        (t, stream.count(t)) for t in (2, stream[-2])
    )
    eos_occurrences = [
        (start + length - 1, doc_id, length - 1)
        for doc_id, start, length, _ in expected
    ]
    assert to_multiset(shards.occurrences(2)) == to_multiset(eos_occurrences)


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), get_default_tokenizer_path(), 2
    )
    assert shards.documents().collect() == []


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        encoding.WordEncoder(
            get_default_tokenizer_path().with_stem("byte_bpe_50k").read_text("utf-8")
        )
