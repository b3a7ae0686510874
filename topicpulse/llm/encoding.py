"""Encode texts as token ids within a Spark task, using a `tokenizers` definition file."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from topicpulse.llm.arrays import flatten_list_array, lengths_to_offsets, split_words

_REMEMBERED_WORDS = 2_000_000
_MAX_CACHED_IDS = 16_000_000
_TEXTS_PER_CALL = 32
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "|"
_PROBE_TEXT = "It's  a probe,\nwith 12 words:\tdéjà vu!"


class TextEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, counts = self._encode_each(texts.to_pylist())
        return ids.astype(np.int32), counts

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, self._id_type)], []
        for batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), self._id_type
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, which is several times faster than `TextEncoder`.

    The ids are identical provided the tokenizer drops whitespace and never merges across it.
    Raises `ValueError` if the tokenizer violates this on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Disable the library's cache: words are encoded once, and it would outlive the task in
        # the Python worker.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = np.zeros(0, self._id_type)
        self._offsets = np.zeros(1, np.int64)
        self._divider = self._encode_each([_WORD_SEPARATOR])[0]
        self._ends_word = _word_end_flags(self._tokenizer)
        if not np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        ):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._look_up(words.vocabulary.cast(pa.large_string()))
        cached_ids = pa.LargeListArray.from_arrays(self._offsets, self._ids)
        ids_per_word = cached_ids.take(cache_indices).take(words.codes)
        text_offsets = ids_per_word.offsets.to_numpy()[lengths_to_offsets(words.counts)]
        return flatten_list_array(ids_per_word).astype(np.int32), np.diff(text_offsets)

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        while len(self._words) > _REMEMBERED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._words = self._words[: len(self._words) // 2]
            self._offsets = self._offsets[: len(self._words) + 1]
            self._ids = self._ids[: self._offsets[-1]]
        # Building a hash table of the chunk's small vocabulary is much cheaper than of the cache.
        vocab_indices = pc.index_in(self._words, vocabulary).combine_chunks()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        # Batch alphabetic words together, because they need no separators.
        misses = misses[
            pc.array_sort_indices(pc.utf8_is_alpha(vocabulary.take(misses))).to_numpy()
        ]
        new_words = vocabulary.take(misses)
        cache_indices[misses] = len(self._words) + np.arange(len(new_words))
        word_strings = new_words.to_numpy(zero_copy_only=False)
        encoded_batches = list(
            map(self._encode_words, batched(word_strings, _WORDS_PER_CALL))
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded_batches)])
        new_offsets = np.cumsum(
            np.concatenate(
                [self._offsets[-1:], *(counts for _, counts in encoded_batches)]
            )
        )
        self._offsets = np.concatenate([self._offsets[:-1], new_offsets])
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one text, then split the ids on end-of-word tokens or separators.

        Every alphabetic word has at least one end-of-word token, so equal totals imply exactly one
        per word. If a word contains the separator's token id, encode each word individually.
        """
        if self._ends_word is not None and "".join(words).isalpha():
            ids, _ = self._encode_each([" ".join(words)])
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        ids, _ = self._encode_each([f" {_WORD_SEPARATOR} ".join([*words, ""])])
        separator_indices = (
            np.flatnonzero(ids == self._divider) if len(self._divider) == 1 else ()
        )
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


def _word_end_flags(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return an end-of-word flag per token id, or None if any byte lacks an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    if not suffix or any(byte + suffix not in vocab for byte in ByteLevel.alphabet()):
        return None
    flags = np.zeros(max(vocab.values()) + 1, bool)
    flags[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return flags
