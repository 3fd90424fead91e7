"""Load public tokenizer files as batch text encoders that run on Spark executors."""

from __future__ import annotations

import hashlib
import json
import os
import string
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from carbontally.llm.runtime import (
    to_list_array,
    release_memory,
    texts_to_bytes,
    texts_from_bytes,
)
from carbontally.llm.words import lengths_to_offsets

_REMEMBERED_PIECES = 800_000
_ENCODE_BATCH_SIZE = 1_000

# Normalizers and split pattern used by lowercasing word-level BPE tokenizers.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# In the "words" and "bytes" families, no token spans from non-whitespace into whitespace, or from a letter into this
# punctuation. Text is split between two bytes whose entries in the before and after flag tables share a bit.
_PUNCTUATION = "!#$%&*,.:;?"
_WHITESPACE = " \t\n\r\x0b\x0c"
_WHITESPACE_LAST_BYTES = {
    chr(codepoint).encode()[-1]
    for codepoint in range(0x3001)
    if chr(codepoint).isspace()
} | {0x8E}
_BEFORE_SPLIT_FLAGS = bytes(
    (byte not in _WHITESPACE_LAST_BYTES) + 2 * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_AFTER_SPLIT_FLAGS = bytes(
    (chr(byte) in _WHITESPACE) + 2 * (chr(byte) in _PUNCTUATION) for byte in range(256)
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by the contents of a *tokenizers* ``.json`` or *sentencepiece* ``.model`` file.

    It is serialized with each task, so executors need no copy of the file. Texts are encoded in full, without added
    special tokens, truncation or padding. Special-token strings inside a text get the library's default handling.
    """

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load the file ``name`` from ``directory`` (default ``$TOKENIZER_DIR``). Absolute paths are used as is."""
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(directory or os.environ["TOKENIZER_DIR"], name)
        )
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"expected a .json or .model file, not {path.name}")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()[:32]

    @property
    def family(self) -> str:
        """The tokenizer family: ``words`` or ``bytes`` if pieces can be encoded independently, else ``other``."""
        if self.library != "tokenizers":
            return "other"
        # The vocabulary makes up most of the file, so discard it as soon as it is parsed.
        spec = json.loads(
            self.content, object_hook=lambda obj: {} if len(obj) > 100 else obj
        )
        added_tokens_split_safe = all(
            token["content"].startswith("<")
            and not set(token["content"]) & set(_PUNCTUATION + _WHITESPACE)
            and not any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in spec["added_tokens"]
        )
        if not added_tokens_split_safe or spec["model"].get("dropout"):
            return "other"
        normalizer = spec["normalizer"] or {}
        pre_tokenizer = spec["pre_tokenizer"] or {}
        *splits, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            return "other"
        if not normalizer and not splits and last_step.get("use_regex", True):
            return "bytes"
        return (
            "words"
            if normalizer.get("normalizers") == _WORD_NORMALIZERS
            and splits == [_WORD_SPLIT]
            else "other"
        )

    def normalised(self, text: Column) -> Column:
        """Replace null with ``""`` and, for the ``words`` family, normalize whitespace. Token ids are unaffected."""
        text = coalesce(text, lit(""))
        return (
            trim(regexp_replace(text, r"[ \t-\r]+", " "))
            if self.family == "words"
            else text
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = _get_encoder(self).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> _CachingEncoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return _CachingEncoder(tokenizer)


class _CachingEncoder:
    """Encoder that caches token ids per piece. Most words repeat, so the library only encodes cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._family = tokenizer.family
        self._known = pa.table(
            {
                "piece": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    @cached_property
    def _library(self):
        if self._tokenizer.library == "sentencepiece":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._tokenizer.content
            )
            return lambda texts: processor.encode(texts, num_threads=1)

        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tokenizers

        backend = tokenizers.Tokenizer.from_buffer(self._tokenizer.content)
        backend.no_truncation()
        backend.no_padding()
        release_memory()
        return lambda texts: [
            encoding.ids
            for encoding in backend.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = array("i"), array("q")
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            id_lists = self._library(strings[start : start + _ENCODE_BATCH_SIZE])
            ids.extend(chain.from_iterable(id_lists))
            lengths.extend(map(len, id_lists))
        return to_list_array(
            np.array(ids, np.int32), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _recall(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Look up distinct ``pieces``, caching any misses. Return all cached id lists and each piece's index."""
        if len(self._known) > _REMEMBERED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._known = self._known[: _REMEMBERED_PIECES // 2]
        matches = pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = pieces.take(misses)
        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": uncached, "ids": self._ask(uncached)})]
        ).combine_chunks()
        return self._known["ids"].combine_chunks(), cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._family == "other":
            id_lists = self._ask(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        pieces, text_offsets = _pretokenize(texts)
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary
        codes = encoded.indices.to_numpy()
        if self._family == "words":
            trimmed = pc.ascii_trim_whitespace(distinct_pieces)
            lowered = pc.if_else(
                pc.match_substring(trimmed, "<"), trimmed, pc.ascii_lower(trimmed)
            ).dictionary_encode()
            distinct_pieces = lowered.dictionary
            codes = lowered.indices.to_numpy()[codes]
        cached_ids, cache_indices = self._recall(distinct_pieces)
        id_lists = cached_ids.take(cache_indices).take(codes)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the pieces and the index of each text's first piece."""
    data, offsets = texts_to_bytes(texts)
    raw = data.tobytes()
    before_flags = np.frombuffer(raw.translate(_BEFORE_SPLIT_FLAGS), np.uint8).copy()
    # A two-byte UTF-8 character with a lead byte above 0xC2 is never whitespace.
    before_flags[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        before_flags[:-1]
        & np.frombuffer(raw.translate(_AFTER_SPLIT_FLAGS), np.uint8)[1:]
    )
    split_mask[offsets] = True
    piece_offsets = np.flatnonzero(split_mask)
    return texts_from_bytes(data, piece_offsets), np.searchsorted(
        piece_offsets, offsets
    )
