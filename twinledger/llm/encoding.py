"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twinledger.llm.arrays import lengths_to_offsets, ranges

_SLICE_BYTES = 2**22
_WORDS_PER_CALL = 256
_WORDS_PER_GATHER = 2**15
# Each task clears its cache of encoded words once it exceeds this size.
_MEMORY_BYTES = 48 * 2**20
_PROBE_TEXT = "Two  words,\tthen\nit's 12 more. "
# A rare word used as a delimiter, so that many words can be encoded in one call and then split.
_SEPARATOR = "~"


class Encoder:
    """A tokenizer that appends ``end_id`` to each text and adds no other special token.

    The vocabulary is serialized with the encoder, so only the driver needs the file.

    Use ``by_word`` for tokenizers that discard whitespace and tokenize words independently. Each
    task then caches the encoding of every distinct word, giving the same ids several times faster.
    """

    def __init__(
        self, vocabulary_file: str | Path, end_id: int, *, by_word: bool = False
    ) -> None:
        self._definition = Path(vocabulary_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_word = by_word
        tokenizer = self._load()
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.token_bytes = 2 if max_token_id < 2**16 else 4
        self._id_type = np.dtype(f"<u{self.token_bytes}")
        if by_word and not _supports_wordwise_encoding(tokenizer):
            raise ValueError(
                f"{vocabulary_file} keeps white space, so it cannot encode by word"
            )
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode non-null texts in consecutive slices, yielding flattened ids and end offsets."""
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        encode = self._encode_by_word if self._by_word else self._encode_whole
        for start, stop in pairwise(boundaries):
            ids, ends = encode(texts[start:stop])
            yield np.insert(ids, ends, self._end_id), ends + np.arange(1, len(ends) + 1)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(list(_decode_texts(texts)))

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(_encode_text(self._tokenizer, text), self._id_type)
            for text in texts
        ]
        return (
            np.concatenate(encoded),
            lengths_to_offsets([len(ids) for ids in encoded])[1:],
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._words.nbytes + self._word_ids.nbytes + self._word_bounds.nbytes
            > _MEMORY_BYTES
        ):
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        cache_indices = self._numbers(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._word_bounds[cache_indices]
        lengths = self._word_bounds[cache_indices + 1] - starts
        split_points = range(_WORDS_PER_GATHER, len(cache_indices), _WORDS_PER_GATHER)
        index_batches = map(
            ranges, np.split(starts, split_points), np.split(lengths, split_points)
        )
        ids = np.concatenate([self._word_ids[indices] for indices in index_batches])
        return ids, lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()[1:]]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())

        ids = [self._word_ids]
        offsets = [self._word_bounds]
        for batch in batched(_decode_texts(words.filter(is_new)), _WORDS_PER_CALL):
            batch_ids, ends = self._encode_words(batch)
            ids.append(batch_ids)
            offsets.append(offsets[-1][-1] + ends)
        self._words = pa.concat_arrays([self._words, words.filter(is_new)])
        self._word_ids, self._word_bounds = np.concatenate(ids), np.concatenate(offsets)
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(
            _encode_text(self._tokenizer, f" {_SEPARATOR} ".join([*words, ""])),
            self._id_type,
        )
        separator_indices = np.flatnonzero(ids == ids[-1])
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(words)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = np.empty(0, self._id_type)
        self._word_bounds = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    word_ids = [
        token for word in _PROBE_TEXT.split() for token in _encode_text(tokenizer, word)
    ]
    return (
        word_ids == _encode_text(tokenizer, _PROBE_TEXT)
        and len(_encode_text(tokenizer, _SEPARATOR)) == 1
    )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (text.decode(errors="replace") for text in raw)
