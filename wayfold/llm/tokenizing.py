"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wayfold.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Each worker caches token ids by word, and clears the cache once it exceeds this size.
MAX_CACHE_BYTES = 64 * 2**20
WORDS_PER_CALL = 512


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes texts without adding special tokens; special-token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across the start of whitespace, so texts can be split there and
    each distinct word encoded only once. Other tokenizers encode whole texts. Broadcast the encoder so
    that each worker reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.by_word = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids).astype(ID_TYPE), sizes_to_offsets(
                np.array([len(text_ids) for text_ids in ids])
            )
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return one binary value of token ids per word, encoding any cache misses. ``words`` must be distinct."""
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_pylist()
        ids = []
        for start in range(0, len(word_strings), WORDS_PER_CALL):
            batch = [word_strings[start : start + WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), flatten_bytes(words)[1]
        )
        return to_binary_array(ids, offsets * ID_TYPE.itemsize)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offset of each space or line feed after a known non-whitespace character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # Include two-byte UTF-8 characters from U+00C0 onwards.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
