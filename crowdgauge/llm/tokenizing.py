"""Encode batches of texts as token ids using the `tokenizers` library."""

from __future__ import annotations

from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crowdgauge.llm.arrays import (
    counts_to_offsets,
    pack,
    concat_ranges,
    split_texts_by_bytes,
    unpack,
)

# Memory limit for the cache of words and their token ids.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256


class BatchEncoder:
    """Encodes texts without truncation or special tokens.

    With `by_word`, each distinct word is tokenized once and cached, which is many times faster.
    The ids are identical as long as the tokenizer drops whitespace, is case-insensitive, splits
    between letters and punctuation, and marks the last token of each piece as end-of-word.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items()
        self._ends_word = np.zeros(
            max(token_id for _, token_id in vocabulary) + 1, bool
        )
        self._ends_word[
            [i for token, i in vocabulary if suffix and token.endswith(suffix)]
        ] = True
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def can_go_by_word(self) -> bool:
        """Return whether full-text and per-word encoding produce the same ids for a sample text."""
        sample = [
            "It's  two o'clock,\tand 3.5 km\r\n\nof\v\fCafés, BARS lie ahead. So . "
        ]
        full_text = self._encode_whole(sample)
        per_word = self._encode_by_word(pa.array(sample))
        return np.array_equal(full_text[0], per_word[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        parts = [
            self._encode_whole(texts[chunk].to_pylist())
            for chunk in split_texts_by_bytes(texts)
        ]
        return tuple(map(np.concatenate, zip(*parts)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._recall_pieces(dict_encoded.dictionary)
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        ids = self._ids[concat_ranges(self._bounds[cache_indices], counts)]
        tokens = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts)[::2], ids
        ).take(dict_encoded.indices)
        text_offsets = tokens.offsets.to_numpy()[
            counts_to_offsets(words.value_lengths().to_numpy())
        ]
        return tokens.values.to_numpy(), np.diff(text_offsets)

    def _recall_pieces(self, words: pa.Array) -> np.ndarray:
        """Return interleaved cache indices for each word and its trailing punctuation."""
        stripped = pc.ascii_rtrim(words, punctuation)
        data, offsets = unpack(words)
        split_offsets = offsets[:-1] + pc.binary_length(stripped).to_numpy()
        can_split = np.array(pc.utf8_is_alpha(stripped), bool)
        # Some non-ASCII letters normalise to a letter and a mark that merges with the punctuation.
        can_split[can_split] = data[split_offsets[can_split] - 1] < 0x80
        piece_offsets = offsets.repeat(2)[1:]
        piece_offsets[1::2][can_split] = split_offsets[can_split]
        is_upper = (
            (data >= ord("A")) & (data <= ord("Z")) & can_split.repeat(np.diff(offsets))
        )
        pieces = pack(
            data | is_upper * np.uint8(0x20), piece_offsets
        ).dictionary_encode()
        return self._recall(pieces.dictionary.cast(pa.large_string()))[
            pieces.indices.to_numpy()
        ]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding cache misses. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMORY_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[np.argsort(pc.utf8_is_alpha(words.take(misses)), kind="stable")]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        parts = [(self._ids, np.diff(self._bounds))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            parts.append(self._encode_words(words[start : start + _WORDS_PER_CALL]))
        self._ids, counts = map(np.concatenate, zip(*parts))
        self._words, self._bounds = pa.concat_arrays(
            [self._words, words]
        ), counts_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word.

        Single-piece words can be encoded as one string and then split on end-of-word markers.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            encodings = self._tokenizer.encode_batch_fast(
                [" ".join(word_list)], add_special_tokens=False
            )
            ids = np.array(encodings[0].ids, np.int32)
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(word_list):
                return ids, np.diff(word_ends, prepend=-1)
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(word_list)
        )
        return np.array(encoded.ids, np.int32), counts
