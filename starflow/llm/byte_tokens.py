"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starflow.llm.arrays import (
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    run_sums,
)

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the UTF-8 leading bytes that may start a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PLAIN_WORD_BYTES = 256


class WordwiseTokenizer:
    """Matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    The split pattern always splits before a space followed by non-whitespace. The two sides of
    such a boundary are independent, so each word can be encoded separately. Plain words are
    encoded by tiktoken using the same vocabulary. The original tokenizer is the fallback for long
    words, special tokens, and characters at or above U+0800, where the two libraries' Unicode
    tables may differ.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer
            or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
            or pre_tokenizer.add_prefix_space
            or any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be plain byte-level BPE, which keeps every byte"
            )
        self._special_tokens = [token.content for token in added_tokens]
        ranks = _merge_ranks(json.loads(tokenizer_json)["model"])
        self._merger = tiktoken.Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()

        is_plain = self._are_plain(words.dictionary)
        fallback_words = words.dictionary.filter(~is_plain)
        plain_words = words.dictionary.filter(is_plain)
        encoded = pa.concat_arrays(
            [self._encode_each(fallback_words), self._encode_together(plain_words)]
        )
        encoded_indices = (
            np.where(
                is_plain,
                len(fallback_words) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        ids, offsets = to_byte_buffers(
            encoded.take(encoded_indices[words.indices.to_numpy()])
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffers(words)
        lengths = np.diff(offsets)
        is_plain = (
            _word_start_mask(data)[offsets[:-1]]
            & (lengths > 1)
            & (lengths <= _PLAIN_WORD_BYTES)
        )
        is_plain &= run_sums(data >= 0xE0, offsets) == 0
        for token in self._special_tokens:
            is_plain &= ~pc.match_substring(words, token).to_numpy(False)
        return is_plain

    def _encode_together(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        ids = self._merger.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return binary_array(ids.astype(ID_TYPE), token_offsets)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        strings = words.view(pa.string()).to_pylist()
        encodings = [
            self._tokenizer.encode(word, add_special_tokens=False) for word in strings
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return binary_array(
            ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
        )


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str) -> WordwiseTokenizer:
    """Return this Python worker's cached tokenizer.

    Building one takes as long as tokenizing a megabyte of text.
    """
    return WordwiseTokenizer(tokenizer_json)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the spaces definitely followed by non-whitespace, in a mask of ``len(data) + 1``."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
    return is_word_start


def _merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id.

    The vocabulary represents unprintable bytes as consecutive code points starting at U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in alphabet + merged_tokens
    }
