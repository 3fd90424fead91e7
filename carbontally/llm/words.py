"""Tokenize batches of texts into integer arrays so that per-token operations can be vectorized with NumPy."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carbontally.llm.runtime import texts_to_bytes, texts_from_bytes

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TYPOGRAPHIC_MARKS = "¡¿«»„“”‘’…–—·\u00a0"
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return hashes * _MULTIPLIER + following


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace each byte in the texts with its entry in the translation ``table``."""
    data, offsets = texts_to_bytes(texts)
    return texts_from_bytes(data.tobytes().translate(table), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment between consecutive ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by windows of ``width`` beginning at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` has the tokens ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode lists of tokens, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        tokens = cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0]
        )
        return tokens.only(pc.binary_length(tokens.vocabulary).to_numpy() > 0)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase terms without punctuation. A term may have several codes, so compare hashes."""
        tokens = cls.split(translate_bytes(texts, _TERM_TRANSLATION_TABLE))
        normalized = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _TYPOGRAPHIC_MARKS)
        return cls(normalized, tokens.codes, tokens.bounds).only(
            pc.binary_length(normalized).to_numpy() > 0
        )

    def only(self, vocabulary_mask: np.ndarray) -> TokenizedTexts:
        """Keep only the tokens whose vocabulary entry is selected by ``vocabulary_mask``."""
        if vocabulary_mask.all():
            return self
        dropped = np.flatnonzero(~vocabulary_mask[self.codes])
        return TokenizedTexts(
            self.vocabulary,
            np.delete(self.codes, dropped),
            self.bounds - np.searchsorted(dropped, self.bounds),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes[self.codes]

    def total(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's tokens, given one integer per vocabulary entry."""
        return segment_sums(np.asarray(vocabulary_values)[self.codes], self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every n-gram of ``width`` tokens within a single text."""
        return self.shaped(range(width))

    def shaped(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`windows`, but for skip-grams with tokens at ``offsets``, which must ascend from 0."""
        width = offsets[-1] + 1
        n_windows = max(len(self.codes) - width + 1, 0)
        hashes = self.hashes[:n_windows]
        for offset in offsets[1:]:
            hashes = chained(hashes, self.hashes[offset : offset + n_windows])
        starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[width - 1 : width - 1 + n_windows]
        )
        return starts, mix64(hashes[starts])

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of tokens covered by an n-gram of ``width`` tokens that repeats within the same text."""
        starts, hashes = self.windows(width)
        keys = chained(hashes, self.owners[starts].astype(np.uint64))
        unique_keys, counts = unique_counts(keys)
        is_repeated = pc.is_in(
            pa.array(keys), pa.array(unique_keys[counts > 1])
        ).to_numpy(zero_copy_only=False)
        return window_coverage_mask(starts[is_repeated], width, len(self.codes))

    def echoes(self) -> np.ndarray:
        """Return a mask of tokens that equal the previous token in the same text."""
        return ~run_start_mask(self.codes) & ~run_start_mask(self.owners)
