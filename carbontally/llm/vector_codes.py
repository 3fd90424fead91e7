"""Embeddings compressed to a byte per part, by product quantization (Jégou, Douze and Schmid, 2011).

Vectors are cut into parts, and each part is replaced by the index of the nearest entry in that position's codebook,
which an Orchard search finds. The codebooks are fitted to all vectors by rounds of Lloyd's algorithm. All arithmetic
is in whole numbers, so neither the partitioning nor the order in which tasks finish can change a code.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    from_json,
    get,
    lit,
    mode,
    sequence,
    substring,
    transform,
    when,
)

from carbontally.llm.orchard import OrchardIndex
from carbontally.llm.runtime import prepare_workers, to_struct_array, texts_from_bytes
from carbontally.llm.vectors import is_valid_vector, to_matrix

_SUMS_AT_ONCE = 64
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, index]`` is a part of a vector of ``length`` components, each times ``2**bits``."""

    entries: np.ndarray
    length: int
    bits: int

    def sha256(self) -> str:
        """The hash of all components in decimal, comma-joined by part, entry and position."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column | str = "embedding") -> Column:
        """A struct of the ``code``, one byte per part, and the ``error``, the sum of the parts' squared distances.

        Both are null for a vector that is not sound or has another length, and if the codebooks are empty. An error
        beyond 64 bits is null too.
        """
        prepare_workers(SparkSession.active())

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searches = self._searches() if self.entries.shape[1] else []
            for vectors in batches:
                yield self._encoded(searches, vectors)

        fits = (
            is_valid_vector(vector)
            & (F.size(vector) == self.length)
            & lit(self.entries.shape[1] > 0)
        )
        encoded = arrow_udf(
            encode_batches, "code binary, error bigint"
        ).asNondeterministic()
        return encoded(when(fits, col(vector) if isinstance(vector, str) else vector))

    def decode(self, code: Column | str = "code") -> Column:
        """The vector that a code stands for, by built-in functions."""
        entries = from_json(
            lit(str((self.entries / 2**self.bits).tolist())),
            "array<array<array<double>>>",
        )

        def entry(part: Column) -> Column:
            return get(
                get(entries, part),
                conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int"),
            )

        parts = transform(sequence(lit(0), lit(len(self.entries) - 1)), entry)
        return F.slice(flatten(parts), 1, self.length)

    def _searches(self) -> list[OrchardIndex]:
        return [
            OrchardIndex(entries)
            for entries in _downcast_if_safe(self.entries, self.length)
        ]

    def _encoded(
        self, searches: list[OrchardIndex], vectors: pa.Array
    ) -> pa.StructArray:
        present = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not present.any():
            return to_struct_array(
                code=pa.nulls(len(vectors), pa.binary()),
                error=pa.nulls(len(vectors), pa.int64()),
            )
        parts = _to_fixed_point_subvectors(
            vectors.drop_null(), len(searches), self.bits
        )
        indexes, errors = zip(
            *[search.nearest(part) for search, part in zip(searches, parts)]
        )
        codes = np.column_stack(indexes).astype(np.uint8)
        error = sum(errors)
        too_large = (error > _MAX_LONG).astype(bool)
        found = {
            "code": texts_from_bytes(
                codes.tobytes(), np.arange(len(codes) + 1) * len(searches), pa.binary()
            ),
            "error": pa.array(
                np.where(too_large, 0, error).astype(np.int64), mask=too_large
            ),
        }
        places = pa.array(np.cumsum(present) - 1, mask=~present)
        return to_struct_array(
            **{name: values.take(places) for name, values in found.items()}
        )


def _fits_long(largest: float, length: int) -> bool:
    """Whether four times the squared distance of any two vectors with such components fits 64 bits."""
    return largest < math.isqrt(_MAX_LONG // (16 * max(length, 1)))


def _downcast_if_safe(numbers: np.ndarray, length: int) -> np.ndarray:
    """Machine integers where those are safe. Python's own take over, slowly, for components of about 90,000 or more."""
    return numbers.astype(
        np.int64 if _fits_long(np.abs(numbers).max(initial=0), length) else object
    )


def _to_fixed_point_subvectors(vectors: pa.Array, parts: int, bits: int) -> np.ndarray:
    """``floor(2**bits * x)`` by part, vector and position. A length that the parts do not divide is filled with 0."""
    matrix = to_matrix(vectors)
    length = matrix.shape[1]
    if _fits_long(float(np.abs(matrix).max(initial=0)) * 2**bits + 1, length):
        whole = np.floor(np.ldexp(matrix, bits)).astype(np.int64)
    else:
        numerators, denominators = np.frompyfunc(float.as_integer_ratio, 1, 2)(matrix)
        whole = numerators * 2**bits // denominators
    whole = np.concatenate(
        [whole, np.zeros((len(whole), -length % parts), whole.dtype)], axis=1
    )
    return np.ascontiguousarray(
        whole.reshape(len(whole), parts, whole.shape[1] // parts).swapaxes(0, 1)
    )


def _sum_subvectors_by_centroid(
    codebooks: Codebooks, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Per part and entry, the sums of the components that are nearest to it, followed by their number."""
    searches, (parts, size, width) = codebooks._searches(), codebooks.entries.shape
    sums = np.zeros((parts, size, width + 1), object)
    for batch in filter(len, batches):
        for total, search, part in zip(
            sums,
            searches,
            _to_fixed_point_subvectors(batch["vector"], parts, codebooks.bits),
        ):
            of_batch = np.zeros(total.shape, part.dtype)
            np.add.at(
                of_batch,
                search.nearest(part)[0],
                np.column_stack([part, np.ones(len(part), part.dtype)]),
            )
            total += of_batch.astype(object)
    return sums


def _serialize_sums(sums: np.ndarray | int) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"sums": [pickle.dumps(sums)]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray | int:
    return sum(
        pickle.loads(packed)
        for batch in batches
        for packed in batch["sums"].to_pylist()
    )


def _update_codebooks(
    vectors: DataFrame, codebooks: Codebooks, tasks: int
) -> Codebooks:
    """One round. Each task sends one table of sums, and executors add those up until few are left."""
    sums = vectors.mapInArrow(
        lambda batches: _serialize_sums(
            _sum_subvectors_by_centroid(codebooks, batches)
        ),
        "sums binary",
    )
    while tasks > _SUMS_AT_ONCE:
        tasks = math.ceil(tasks / _SUMS_AT_ONCE)
        sums = sums.repartition(tasks).mapInArrow(
            lambda batches: _serialize_sums(_merge_partial_sums(batches)), "sums binary"
        )
    totals = _merge_partial_sums(sums.toArrow().to_batches())
    counts = totals[..., -1:]
    means = totals[..., :-1] // np.maximum(counts, 1)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))


def fit_codebooks(
    embeddings: DataFrame,
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    bits: int = 10,
) -> Codebooks:
    """Fit a codebook of at most 256 ``entries`` to each of ``parts`` equal parts of the vectors, in ``rounds`` scans.

    A component ``x`` counts as ``floor(2**bits * x)``. The codebooks start as the vectors with the smallest ``vec_id``,
    null last and equal ids in the order of their vectors, and are shorter if there are fewer; an empty table gives
    empty ones. A round moves each entry to the floor of the mean of the parts that are nearest to it, with ties to
    the lower index, and leaves an unused entry where it is. Repeated rows all count. Vectors that are not sound, or
    not of the most common length, take no part, and other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError(
            "a code has one byte per part, so a codebook takes from 1 to 256 entries"
        )
    prepare_workers(embeddings.sparkSession)
    sound = embeddings.select("vec_id", col(vector).alias("vector")).filter(
        is_valid_vector("vector")
    )
    length = sound.agg(mode(F.size("vector"), deterministic=True)).first()[0]
    if length is None:
        return Codebooks(np.zeros((parts, 0, 0), object), 0, bits)
    sound = sound.filter(F.size("vector") == length)
    first = (
        sound.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        _to_fixed_point_subvectors(first, parts, bits).astype(object), length, bits
    )
    vectors = sound.select("vector")
    tasks = vectors.rdd.getNumPartitions()
    for _ in range(rounds):
        codebooks = _update_codebooks(vectors, codebooks, tasks)
    return codebooks
