"""Extract the main text of web pages by detecting content repeated across a host.

The pages of a host are concatenated into one token stream of words and block markup. Suffixes with a long common
prefix are adjacent in its suffix array, so a single pass counts the distinct pages that contain each run of tokens
(the run's "support"). Blocks covered by repeated runs are treated as boilerplate, and unique content is kept.

Pages are parsed once and stored in compressed shards, each with its own suffix array. A large host spans several
shards, so each of them also emits the hashes and counts of its distinct runs and receives the host-level totals for
the runs it shares. This aggregation is split into passes ("waves") so that shuffle files can be freed in between.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from carbontally.llm.html_blocks import Block, Page, Region, parse_page
from carbontally.llm.html_choice import MIN_PAGES, select_main_blocks
from carbontally.llm.runtime import (
    to_list_array,
    join_lookup_table,
    prepare_workers,
    release_memory,
)
from carbontally.llm.words import (
    lengths_to_offsets,
    chained,
    unique_counts,
    mix64,
    run_start_mask,
    segment_sums,
)
from carbontally.schemas import LONG, STRING, schema
from carbontally.sources.scratch import stored

# A block still counts as repeated if at most 1 in N of its words is not covered by a repeated run.
_UNCOVERED_ONE_IN = 10
# Sentinel run key emitted for every page, so its count is the number of distinct pages.
_PAGE_COUNT_KEY = np.uint64(0)
# A bucket holds about as many runs as a shard regardless of host size, so 48 hash bits are enough to distinguish
# them. The remaining 16 bits of each uint64 store the count.
_COUNT_BITS = np.uint64(16)
_LONG_TOKEN_BYTES = 32
_DEDUP_CACHE_SIZE = 100_000
_RESULT_SCHEMA = schema(
    page_id=LONG, url=STRING, text=STRING, n_blocks=LONG, n_repeated_blocks=LONG
)


class _ShardEntry(NamedTuple):
    """A serialized page and its metadata within a shard."""

    page_id: int | None
    url: str | None
    host: int
    host_shards: int
    votes: bool
    """Whether the page counts toward support. Only one per main text does, so duplicates don't become boilerplate."""
    lines: bytes
    layout: bytes


def _serialize_page(page: Page) -> tuple[bytes, bytes]:
    """Serialize a page to token lines (one per block, wrapped in two markup tokens) and JSON layout metadata."""
    lines = "".join(
        [f"\x01{block.markup} {block.text} \x02\n" for block in page.blocks]
    )
    return (
        lines.encode(),
        json.dumps(
            [[block[2:] for block in page.blocks], page.regions], separators=",:"
        ).encode(),
    )


def _deserialize_page(entry: _ShardEntry) -> Page:
    block_layouts, regions = json.loads(entry.layout)
    lines = entry.lines.decode().split("\n")
    blocks = [
        Block(*line[1:-2].split(" ", 1), *layout)
        for line, layout in zip(lines, block_layouts)
    ]
    return Page(blocks, [Region(*region) for region in regions])


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` tokens, and a mask of where that prefix changes.

    Uses prefix doubling (Manber and Myers, 1993), stopping at ``depth``: any longer repeat is a chain of repeats of
    that length, so sorting further would add no coverage. The end of the stream sorts before any token.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << 31
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = run_start_mask(keys[order])
        sorted_depth += step
        if sorted_depth == depth:
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def hash_tokens(stream: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token's byte range in ``stream``. All but very long tokens are read eight bytes at a time."""
    chunks = np.ndarray(len(stream), "<u8", stream + bytes(8), strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for offset in range(0, _LONG_TOKEN_BYTES, 8):
        unused_bits = (8 * np.maximum(offset + 8 - lengths[pending], 0)).astype(
            np.uint64
        )
        hashes[pending] = mix64(
            hashes[pending] + (chunks[starts[pending] + offset] << unused_bits)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            stream[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes


class _HostPages:
    """One host's pages within a shard, concatenated into a single stream of token hashes."""

    def __init__(self, entries: list[_ShardEntry]):
        self.entries = entries
        self.host = entries[0].host
        self.host_shards = entries[0].host_shards
        self.votes = np.array([entry.votes for entry in entries])
        stream = b"".join([entry.lines for entry in entries])
        data = np.frombuffer(stream, np.uint8)
        ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        lengths = np.diff(ends, prepend=-1) - 1
        self.tokens = hash_tokens(stream, ends - lengths, lengths)
        self.first_blocks = lengths_to_offsets(
            [entry.lines.count(b"\n") for entry in entries]
        )
        self.block_bounds = np.append(0, np.flatnonzero(data[ends] == ord("\n")) + 1)
        page_bounds = self.block_bounds[self.first_blocks]
        self.owners = np.repeat(np.arange(len(entries)), np.diff(page_bounds))
        self.left_on_page = page_bounds[1:][self.owners] - np.arange(len(ends))

    def support(self, length: int) -> np.ndarray:
        """Count the deduplicated pages that contain the run of ``length`` tokens starting at each position."""
        order, is_new_prefix = build_suffix_array(
            pa.array(self.tokens).dictionary_encode().indices.to_numpy(), length
        )
        fits_in_page = self.left_on_page[order] >= length
        order = order[fits_in_page]
        run_ids = (np.cumsum(is_new_prefix) - 1)[fits_in_page]
        page_indices = self.owners[order]
        run_page_pairs = unique_counts(
            (run_ids << 31 | page_indices)[self.votes[page_indices]]
        )[0]
        support = np.zeros(len(self.tokens), np.int64)
        support[order] = np.bincount(run_page_pairs >> 31, minlength=len(support))[
            run_ids
        ]
        return support

    def runs(
        self, length: int, waves: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, page index, bucket and key of every run of ``length`` tokens.

        The last three arrays end with a :data:`_PAGE_COUNT_KEY` entry per page. A bucket's wave is ``bucket % waves``.
        """
        starts = np.flatnonzero(self.left_on_page >= length)
        count = max(len(self.tokens) - length + 1, 0)
        hashes = reduce(
            chained, (self.tokens[offset : offset + count] for offset in range(length))
        )
        hashes = np.append(hashes[starts], np.full(len(self.entries), _PAGE_COUNT_KEY))
        buckets = mix64(hashes) % np.uint64(-(-self.host_shards // waves) * waves)
        page_indices = np.append(self.owners[starts], np.arange(len(self.entries)))
        return starts, page_indices, buckets, hashes >> _COUNT_BITS

    def block_supports(self, support: np.ndarray, length: int) -> np.ndarray:
        """Return, for each block, the highest support at which runs still cover nearly all of its words."""
        token_support = support.copy()
        bounds = self.block_bounds
        for offset in range(1, length):
            np.maximum(
                token_support[offset:], support[:-offset], out=token_support[offset:]
            )
        token_support[bounds[:-1]] = token_support[bounds[1:] - 1] = 0
        # Within each block, the two markup tokens now sort first, followed by the words in ascending order of support.
        stride = token_support.max(initial=0) + 1
        sizes = np.diff(bounds)
        sorted_keys = np.sort(
            np.repeat(np.arange(len(sizes)) * stride, sizes) + token_support
        )
        return sorted_keys[bounds[:-1] + 2 + (sizes - 2) // _UNCOVERED_ONE_IN] % stride


def _group_by_host(shard: bytes) -> Iterator[list[_ShardEntry]]:
    by_host: dict[int, list[_ShardEntry]] = {}
    for entry in pickle.loads(zstandard.decompress(shard)):
        by_host.setdefault(entry.host, []).append(entry)
    yield from by_host.values()
    release_memory()


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with the compressed ``page`` and a ``content`` hash, which is null for known duplicates."""
    compress = zstandard.ZstdCompressor().compress
    seen = set()
    for batch in batches:
        pages, content_hashes = [], []
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse_page(html.as_py() or "")
            text = "\n".join(page.blocks[idx].text for idx in select_main_blocks(page))
            content_hash = xxhash.xxh3_64_intdigest(f"{host} {text}") >> 1
            content_hashes.append(None if content_hash in seen else content_hash)
            pages.append(compress(b"".join(_serialize_page(page))))
            seen = seen if len(seen) < _DEDUP_CACHE_SIZE else set()
            seen.add(content_hash)
        parsed = batch.drop_columns("html").append_column(
            "content", pa.array(content_hashes, pa.int64())
        )
        yield parsed.append_column("page", pa.array(pages, pa.binary()))


def _pack_shards(
    shard_pages: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack pages into shards. Input must be sorted by host and content. Single-shard hosts are never split."""

    def build_shard() -> pa.RecordBatch:
        pages = zstandard.compress(pickle.dumps(entries))
        return pa.record_batch(
            {
                "has_large_host": [any(entry.host_shards > 1 for entry in entries)],
                "pages": [pages],
            }
        )

    decompress, entries, size, previous_hash = (
        zstandard.ZstdDecompressor().decompress,
        [],
        0,
        None,
    )
    for batch in batches:
        for row in batch.to_pylist():
            content_hash = row.pop("content")
            page = decompress(row.pop("page"))
            is_full = len(entries) >= shard_pages or size >= shard_bytes
            if is_full and (row["host_shards"] > 1 or row["host"] != entries[-1].host):
                yield build_shard()
                entries, size = [], 0
            is_canonical = content_hash not in (None, previous_hash)
            lines_end = page.rfind(b"\n") + 1
            entries.append(
                _ShardEntry(
                    **row,
                    votes=is_canonical,
                    lines=page[:lines_end],
                    layout=page[lines_end:],
                )
            )
            size = size + len(page)
            previous_hash = content_hash
    if entries:
        yield build_shard()


def _encode_run_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys with their counts, byte-shuffled so that the high-order bytes compress well."""
    values = np.diff(keys, prepend=np.uint64(0)) << _COUNT_BITS | counts.astype(
        np.uint64
    )
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _decode_run_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
    return np.cumsum(values >> _COUNT_BITS), (
        values & np.uint64(2**_COUNT_BITS - 1)
    ).astype(np.int64)


def _count_runs_by_bucket(
    pages: _HostPages, min_run: int, wave: int, waves: int
) -> tuple[np.ndarray, list[bytes]]:
    """Return a wave's buckets and the encoded run counts of each. Runs found only on duplicate pages have count 0."""
    _, page_indices, buckets, keys = pages.runs(min_run, waves)
    order = np.flatnonzero(buckets % np.uint64(waves) == wave)
    order = order[
        np.argsort(keys[order] << _COUNT_BITS | page_indices[order].astype(np.uint64))
    ]
    order = order[
        np.argsort(
            buckets[order].astype(np.min_scalar_type(pages.host_shards + waves)),
            kind="stable",
        )
    ]
    page_indices, buckets, keys = page_indices[order], buckets[order], keys[order]
    is_new_key = run_start_mask(keys) | run_start_mask(buckets)
    is_counted = (is_new_key | run_start_mask(page_indices)) & pages.votes[page_indices]
    counts = segment_sums(is_counted, np.append(np.flatnonzero(is_new_key), len(keys)))
    bucket_ids, sizes = unique_counts(buckets[is_new_key].astype(np.int64))
    keys, bounds = keys[is_new_key], lengths_to_offsets(sizes)
    return bucket_ids, [
        _encode_run_counts(keys[start:end], counts[start:end])
        for start, end in pairwise(bounds)
    ]


def _partition_runs(
    min_run: int, wave: int, waves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row of run counts per host, shard and bucket in this wave, for multi-shard hosts only."""
    for batch in batches:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["pages"]):
            for pages in (
                _HostPages(entries)
                for entries in _group_by_host(packed.as_py())
                if entries[0].host_shards > 1
            ):
                buckets, runs = _count_runs_by_bucket(pages, min_run, wave, waves)
                keys = {
                    "host": np.full(len(runs), pages.host),
                    "bucket": buckets,
                    "shard": np.full(len(runs), shard),
                }
                yield pa.record_batch(keys | {"runs": pa.array(runs, pa.binary())})


def _hash_run_keys(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return chained(mix64(buckets.astype(np.uint64)), keys).view(np.int64)


def _aggregate_bucket_counts(rows: pa.Table) -> pa.Table:
    """Return, for each shard, the host-level counts of its repeated runs that also occur in other shards."""
    keys, counts = zip(*map(_decode_run_counts, rows["runs"].to_pylist()))
    bounds, keys, counts = (
        lengths_to_offsets([len(part) for part in keys]),
        np.concatenate(keys),
        np.concatenate(counts),
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = (totals > counts) & ((totals >= MIN_PAGES) | (keys == _PAGE_COUNT_KEY))
    hashes = _hash_run_keys(rows["bucket"].to_numpy()[:1], keys[is_shared])
    bounds = lengths_to_offsets(is_shared)[bounds]
    result = rows.select(["host", "shard"]).append_column(
        "runs", to_list_array(hashes, bounds)
    )
    return result.append_column(
        "support", to_list_array(totals[is_shared], bounds)
    ).filter(np.diff(bounds) > 0)


def _compute_host_support(
    pages: _HostPages, shared_counts: pa.Table, min_run: int, waves: int
) -> tuple[np.ndarray, int]:
    """Return the host-level support of the run starting at each token, and the host's distinct page count."""
    support = pages.support(min_run)
    n_pages = int(pages.votes.sum())
    if pages.host_shards == 1:
        return support, n_pages
    shared_counts = shared_counts.filter(pc.field("host") == pages.host)
    starts, _, buckets, keys = pages.runs(min_run, waves)
    indices = pc.index_in(
        pa.array(_hash_run_keys(buckets, keys)), pc.list_flatten(shared_counts["runs"])
    )
    totals = (
        pc.list_flatten(shared_counts["support"]).take(indices).fill_null(0).to_numpy()
    )
    support[starts] = np.maximum(support[starts], totals[: len(starts)])
    return support, max(n_pages, int(totals[-1]))


def _extract_shard(
    min_run: int, waves: int, shard: pa.Table, shared_counts: pa.Table
) -> pa.Table:
    rows = []
    for pages in map(_HostPages, _group_by_host(shard["pages"][0].as_py())):
        support, n_host_pages = _compute_host_support(
            pages, shared_counts, min_run, waves
        )
        block_supports = pages.block_supports(support, min_run).tolist()
        for entry, page, first_block in zip(
            pages.entries, map(_deserialize_page, pages.entries), pages.first_blocks
        ):
            page_supports = block_supports[first_block : first_block + len(page.blocks)]
            main_indices = select_main_blocks(page, page_supports, n_host_pages)
            n_repeated = len(
                {
                    idx for idx, count in enumerate(page_supports) if count >= MIN_PAGES
                }.difference(main_indices)
            )
            text = "\n".join(page.blocks[idx].text for idx in main_indices)
            rows.append(
                (entry.page_id, entry.url, text, len(page_supports), n_repeated)
            )
    return pa.table(
        [list(column) for column in zip(*rows)], schema=to_arrow_schema(_RESULT_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame,
    min_run: int = 6,
    shard_pages: int = 400,
    shard_bytes: int = 8 << 20,
    waves: int = 2,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_repeated_blocks`` (removed as repeats) per row.

    ``text`` holds the retained blocks in page order, one per line. Repeats must be at least ``min_run`` tokens long.
    A host with more than ``shard_pages`` pages or ``shard_bytes`` of HTML is hash-partitioned into shards of that size.
    Repeats are counted across all shards, so the result does not depend on sharding or on ``waves``; more waves use
    less disk but take longer. Null or empty HTML yields empty text. A page whose URL is null or has no host is treated
    as its own host. Duplicate rows are all returned but count as one page. Other columns are ignored regardless of
    name, and empty input yields an empty result.
    """
    if not 0 < 2 * shard_pages < 2 ** int(_COUNT_BITS):
        raise ValueError("a shard takes from 1 to 32,767 pages")
    prepare_workers(pages.sparkSession)
    hostname = nullif(
        lower(regexp_extract("url", r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#]*)", 1)),
        lit(""),
    )
    host = when(hostname.isNotNull(), xxhash64(hostname)).otherwise(
        xxhash64("page_id", "url", "html")
    )
    pages = pages.select(col("page_id").cast("long"), "url", "html", host.alias("host"))
    shards_needed = greatest(
        F.count("*") / shard_pages, F.sum(octet_length("html")) / shard_bytes
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(ceil(shards_needed).alias("host_shards"))
        .where(col("host_shards") > 1)
    )
    with_shard_counts = join_lookup_table(
        pages, large_hosts, ["host"], "left", ["page_id", "url"]
    ).fillna(1, ["host_shards"])
    parsed = with_shard_counts.select(
        "page_id", "url", "host", "host_shards", "html"
    ).mapInArrow(
        _parse_pages,
        "page_id bigint, url string, host bigint, host_shards bigint, content bigint, page binary",
    )
    # Salt by content hash to co-locate duplicates and count only one. Those already flagged by their task are spread.
    salt = pmod(
        coalesce("content", xxhash64("page_id", "url", spark_partition_id())),
        "host_shards",
    )
    shards = stored(
        parsed.withColumn("share", salt)
        .repartition("host", "share")
        .drop("share")
        .sortWithinPartitions("host", "content", "page_id", "url")
        .mapInArrow(
            partial(_pack_shards, shard_pages, shard_bytes),
            "has_large_host boolean, pages binary",
        )
        .withColumn("shard", monotonically_increasing_id())
    )

    def aggregate_wave(wave: int) -> DataFrame:
        run_counts = shards.where("has_large_host").mapInArrow(
            partial(_partition_runs, min_run, wave, waves),
            "host bigint, bucket bigint, shard bigint, runs binary",
        )
        output_schema = (
            "host bigint, shard bigint, runs array<bigint>, support array<bigint>"
        )
        return stored(
            run_counts.groupBy("host", "bucket").applyInArrow(
                _aggregate_bucket_counts, output_schema
            )
        )

    shared_counts = reduce(DataFrame.union, map(aggregate_wave, range(waves)))
    cogrouped = shards.groupBy("shard").cogroup(shared_counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, counts: _extract_shard(min_run, waves, shard, counts),
        _RESULT_SCHEMA,
    )
