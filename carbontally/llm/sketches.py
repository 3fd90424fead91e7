"""Shingle sets and one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carbontally.llm.runtime import to_list_array, to_struct_array
from carbontally.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    chained,
    mix64,
    run_start_mask,
)

PARITY_WORDS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus per-text offsets.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words has a single
    shingle covering all of them, and a text with no words has none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    starts, hashes = words.windows(width)
    sets = np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_hashes = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        sets[text_idx] = np.array(
            [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
        )
    sets = [
        sorted_hashes[run_start_mask(sorted_hashes)]
        for sorted_hashes in map(np.sort, sets)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute one-permutation MinHash signatures (Li, Owen and Zhang, 2012), keeping the minimum hash per bin.

    An empty bin copies the first non-empty bin in a random probe sequence shared by all texts (optimal
    densification; Shrivastava, 2017). Two sets then match in a bin with probability equal to their Jaccard similarity.
    """
    sizes = np.diff(offsets)
    minima = np.full(len(sizes) * bins, _EMPTY_BIN)
    np.minimum.at(
        minima,
        np.repeat(np.arange(len(sizes)) * bins, sizes)
        + (shingles % bins).astype(np.int64),
        shingles,
    )
    minima = minima.reshape(-1, bins)
    signatures = minima.copy()
    text_idx, empty_bins = np.nonzero(
        (minima == _EMPTY_BIN) & (minima.min(axis=1) != _EMPTY_BIN)[:, None]
    )
    for attempt in count(1):
        if not len(text_idx):
            return signatures
        probe_bins = (
            mix64(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % bins
        ).astype(np.int64)
        probe_values = minima[text_idx, probe_bins[empty_bins]]
        signatures[text_idx, empty_bins] = probe_values
        text_idx = text_idx[probe_values == _EMPTY_BIN]
        empty_bins = empty_bins[probe_values == _EMPTY_BIN]


def fingerprints(
    width: int, bands: int, band_rows: int, texts: pa.Array
) -> pa.StructArray:
    """Return each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and per-band LSH ``buckets``."""
    shingles, offsets = shingle_sets(texts, width)
    signatures = minhash_signatures(shingles, offsets, bands * band_rows).reshape(
        len(texts), bands, band_rows
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for row in range(band_rows):
        buckets = mix64(chained(buckets, signatures[:, :, row]))
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=to_list_array(
            buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
        ),
    )


def sets_with_parities(width: int, texts: pa.Array) -> pa.StructArray:
    """Return each text's ``shingles`` and a ``parity`` bitmap in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    shingles, offsets = shingle_sets(texts, width)
    n_bits = 64 * PARITY_WORDS
    bit_positions = np.repeat(np.arange(len(texts)) * n_bits, np.diff(offsets)) + (
        shingles % n_bits
    ).astype(np.int64)
    parities = np.packbits(
        np.bincount(bit_positions, minlength=len(texts) * n_bits) & 1
    ).view(np.int64)
    return to_struct_array(
        shingles=to_list_array(shingles.view(np.int64), offsets),
        parity=to_list_array(parities, np.arange(len(texts) + 1) * PARITY_WORDS),
    )
