"""Encode texts as token ids with the ``tokenizers`` library."""

import os
import re
import struct
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillworks.llm.words import lengths_to_offsets, split_words

CACHED_WORDS = 250_000
MAX_CACHED_WORD_CHARS = 32
_ENCODE_BATCH_SIZE = 512

_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class TextEncoder:
    """Encodes texts as packed token ids, appending ``end_id`` to each. No other special tokens are added.

    Set ``by_words`` for a tokenizer that splits on whitespace and discards it. A text's ids are then the
    concatenated ids of its words, so a worker encodes each distinct word once, which is several times faster.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_words: bool = False):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_words = by_words
        self._cache: dict[str, bytes] = {}
        if by_words and not self._ignores_white_space():
            raise ValueError("by_words needs a tokenizer that discards white space")
        self._spelling = None
        if by_words:
            self._learn_spelling()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value per text, containing its token ids packed as ``id_type``."""
        if not self._by_words:
            return pa.array(
                [ids + self._end for ids in self._pack(texts.to_pylist())], pa.binary()
            )
        words = split_words(texts)
        encoded_vocab = pa.array(
            [
                *self._look_up(
                    words.vocabulary.to_numpy(zero_copy_only=False).tolist()
                ),
                self._end,
            ]
        )
        encoded_words = encoded_vocab.take(
            np.insert(words.codes, words.offsets[1:], len(encoded_vocab) - 1)
        )
        # A text's encoded words are already contiguous in the buffer, so per-text offsets concatenate them.
        _, word_offsets, data = encoded_words.buffers()
        text_offsets = np.frombuffer(word_offsets, np.int32)[
            words.offsets + np.arange(len(texts) + 1)
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(text_offsets), data]
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        packed = list(map(self._cache.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            miss_indices, self._pack_words([words[i] for i in miss_indices])
        ):
            packed[i] = ids
            if len(words[i]) <= MAX_CACHED_WORD_CHARS:
                self._cache[words[i]] = ids
        if len(self._cache) > CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(self._cache) - CACHED_WORDS * 3 // 4):
                self._cache.popitem()
        return packed

    def _pack_words(self, words: list[str]) -> list[bytes]:
        """Encode words, passing plain letter runs directly to the tokenizer's model at less than half the cost."""
        if self._spelling is None:
            return self._pack(words)
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_texts = list(
            {match[2] if match else word for word, match in zip(words, matches)}
        )
        fallback_ids = dict(zip(fallback_texts, self._pack(fallback_texts)))
        tokenize = self._tokenizer.model.tokenize
        normalization_table = self._spelling
        type_code = self.id_type.char

        def pack_plain_word(letters: str, punctuation: str) -> bytes:
            ids = [
                token.id for token in tokenize(letters.translate(normalization_table))
            ]
            return (
                struct.pack(f"<{len(ids)}{type_code}", *ids) + fallback_ids[punctuation]
            )

        return [
            pack_plain_word(*match.groups()) if match else fallback_ids[word]
            for word, match in zip(words, matches)
        ]

    def _pack(self, texts: list[str]) -> list[bytes]:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packed = []
        for batch_start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            data = np.fromiter(chain.from_iterable(id_lists), self.id_type).tobytes()
            offsets = lengths_to_offsets(
                np.array([len(ids) for ids in id_lists]) * self.id_type.itemsize
            ).tolist()
            packed += [data[start:end] for start, end in pairwise(offsets)]
        return packed

    def _ignores_white_space(self) -> bool:
        def get_token_ids(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        probe = " One  two,\nthree's\t4 ! \r\n"
        return get_token_ids(probe) == [
            token_id for word in probe.split() for token_id in get_token_ids(word)
        ]

    def _learn_spelling(self) -> None:
        """Build a per-letter normalization table, keeping it only if it reproduces the tokenizer on probe words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not (normalizer and pre_tokenizer) or any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        ):
            return
        splits = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LETTERS
        )
        self._spelling = {
            ord(letter): "".join(text for text, _ in parts)
            for letter, parts in zip(_LETTERS, splits)
        }
        probes = [
            _LETTERS,
            _LETTERS[::-1] + _PUNCTUATION,
            *(f"Word{mark}" for mark in _PUNCTUATION),
        ]
        if self._pack_words(probes) != self._pack(probes):
            self._spelling = None
