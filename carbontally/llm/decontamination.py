"""Detect benchmark items in a training corpus, including edited or partly paraphrased copies.

Rare word trigrams and skip-grams from the items serve as seeds. A corpus scan extracts passages with clustered seed
hits, a join on the seeds generates candidate (passage, item) pairs, and word-level Smith-Waterman alignment scores each
pair. Boilerplate shared by many items, such as an instruction, yields no seeds and contributes little to the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carbontally.llm.runtime import (
    to_list_array,
    per_text,
    prepare_workers,
    slices,
    to_struct_array,
    texts_to_bytes,
    exclude_doc_ids,
)
from carbontally.llm.words import TokenizedTexts, mix64
from carbontally.operators.joins import lookup_join
from carbontally.sources.scratch import stored, stored_and_measured, working_steps

_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Weight of a word whose context is unique to one item.
_FULL_WEIGHT = 64
# Word offsets of each seed pattern. The hash does not encode the pattern, so a gapped seed can match
# a contiguous one across an inserted or deleted word.
_SEED_PATTERNS = [(0, 1, 2), (0, 1, 3), (0, 2, 4)]
# An item of up to three words is a single seed; longer items require two seed hits.
_MAX_SHORT_ITEM_WORDS = 3
_MIN_SEEDS = 2
_MAX_ITEMS_PER_SEED = 8
_SHARED_PHRASE_WORDS = 5
_MIN_MATCHED_WORDS = 8
_MARGIN_WORDS = 48
# Smoothing prior added to the corpus word count, so every trigram counts as rare in a tiny corpus.
# Not applied to one- or two-word items, which must be rare by observed frequency.
_PRIOR_WORDS = 1_000_000
_MAX_FILTER_CELLS = 1 << 22
# Scripts written without spaces, where each character counts as half a word, and their punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WIDE_PUNCTUATION_PATTERN = (
    r"[\x{3000}-\x{3003}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
_PASSAGE_SCHEMA = (
    "first_word bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"
)


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter of at most 32 MiB that sets two bits in one cell per hash. A later join drops false positives."""

    cells: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> _BloomFilter:
        num_cells = min(1 << (2 * hashes.count()).bit_length(), _MAX_FILTER_CELLS)
        hash_col = hashes.columns[0]
        bits = expr(
            f"shiftleft(1L, int({hash_col} & 63)) | shiftleft(1L, int(shiftright({hash_col}, 6) & 63))"
        )
        cell_idx = shiftright(hash_col, 12).bitwiseAND(num_cells - 1)
        nonzero_cells = (
            hashes.groupBy(cell_idx.alias("cell"))
            .agg(bit_or(bits).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(cells))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.value
        hashes = hashes.view(np.int64)
        cell = cells[(hashes >> 12) & (len(cells) - 1)]
        return ((cell >> (hashes & 63)) & (cell >> ((hashes >> 6) & 63)) & 1).astype(
            bool
        )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, ignoring case and punctuation. Each character of an unspaced script is a separate token."""
    utf8_bytes = texts_to_bytes(texts)[0]
    # These UTF-8 lead bytes cover all unspaced scripts and exclude general punctuation.
    if ((utf8_bytes >= 0xE0) & (utf8_bytes != 0xE2)).any():
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION_PATTERN, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return TokenizedTexts.terms(texts)


def _exact_match_seeds(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of non-empty texts of at most :data:`_MAX_SHORT_ITEM_WORDS` words, and a whole-text seed for each."""
    short_idx = np.flatnonzero(
        (words.counts > 0) & (words.counts <= _MAX_SHORT_ITEM_WORDS)
    )
    seeds = np.zeros(len(short_idx), np.uint64)
    for offset in range(_MAX_SHORT_ITEM_WORDS):
        has_word = words.counts[short_idx] > offset
        seeds[has_word] = mix64(
            seeds[has_word] + words.hashes[words.bounds[short_idx[has_word]] + offset]
        )
    return short_idx, mix64(seeds)


def _parse_items(texts: pa.Array) -> pa.ListArray:
    """Return each word's hash and size, and the hashes of the phrase and seeds starting at it (0 if there is none)."""
    words = _tokenize_normalized(texts)

    def scatter_hashes(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        dense = np.zeros(len(words.codes), np.int64)
        dense[starts] = hashes.view(np.int64)
        return dense

    seeds = [scatter_hashes(*words.shaped(pattern)) for pattern in _SEED_PATTERNS]
    for length in range(1, _MAX_SHORT_ITEM_WORDS):
        seeds[0] += scatter_hashes(*words.windows(length)) * (
            words.counts[words.owners] == length
        )
    short_idx, exact_seeds = _exact_match_seeds(words)
    is_unspaced = pc.match_substring_regex(
        words.vocabulary, _UNSPACED_SCRIPT_PATTERN
    ).to_numpy(zero_copy_only=False)
    entries = to_struct_array(
        word=words.hashes.view(np.int64),
        size=np.where(is_unspaced, 0.5, 1.0)[words.codes],
        phrase=scatter_hashes(*words.windows(_SHARED_PHRASE_WORDS)),
        seeds=to_list_array(
            np.column_stack(seeds).ravel(), np.arange(len(words.codes) + 1) * len(seeds)
        ),
        whole=scatter_hashes(words.bounds[short_idx], exact_seeds),
    )
    return to_list_array(entries, words.bounds)


def _with_item_frequency(df: DataFrame, key: str) -> DataFrame:
    """Add ``items``, the number of distinct items that share the row's ``key``. Rows whose key is 0 get a count of 1."""
    counts = (
        df.filter(col(key) != 0)
        .select(key, "item")
        .distinct()
        .groupBy(key)
        .agg(count("*").alias("items"))
    )
    shared_keys = stored(counts.filter(col("items") > 1))
    return lookup_join(df, shared_keys, [key], "left", ["item", "place"]).fillna(
        1, ["items"]
    )


def _compute_item_weights(item_tokens: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``item_words`` and their ``weights``.

    A word in a phrase shared by n items is weighted by 1/n, normalized to the item's least shared word.
    """
    phrase_window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(1 - _SHARED_PHRASE_WORDS, 0)
    )
    frequencies = _with_item_frequency(item_tokens, "phrase").withColumn(
        "items", F.max("items").over(phrase_window)
    )
    weight = floor(
        _FULL_WEIGHT
        * col("size")
        * F.min("items").over(Window.partitionBy("item"))
        / col("items")
    )
    sorted_words = sort_array(collect_list(struct("place", "word", "weight"))).alias(
        "words"
    )
    items = frequencies.withColumn("weight", weight).groupBy("item").agg(sorted_words)
    return items.select(
        "item",
        col("words.word").alias("item_words"),
        col("words.weight").alias("weights"),
    )


def _count_words(
    wanted: _BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-slice counts of the words that pass ``wanted``, plus a null-word row with the slice's total word count."""
    for batch in batches:
        for _, texts in slices(batch["text"]):
            words = _tokenize_normalized(texts)
            is_hit = wanted.passes(words.vocabulary_hashes)
            counts = np.bincount(words.codes, minlength=len(is_hit))
            hit_hashes = pa.array(words.vocabulary_hashes[is_hit].view(np.int64))
            hashes = pa.concat_arrays([hit_hashes, pa.nulls(1, pa.int64())])
            yield pa.record_batch(
                [hashes, np.append(counts[is_hit], len(words.codes))], ["word", "times"]
            )


def _select_rare_seeds(
    docs: DataFrame, item_tokens: DataFrame, max_probability: float
) -> DataFrame:
    """Return each ``item``'s rare seeds, with their position (``place``) and the item's ``length``.

    Seeds shared by many items are dropped, unless they are the item's least shared ones. Of the rest, an item keeps
    those whose words are unlikely to co-occur by chance; items that are not short always keep at least the rarer half.
    The probability is estimated from corpus-wide unigram frequencies. Trigram counts would be misleading, because
    an item that leaked a million times would look common.
    """
    word_filter = _BloomFilter.of(item_tokens.select("word"))
    counts = docs.select("text").mapInArrow(
        partial(_count_words, word_filter), "word bigint, times bigint"
    )
    total_words = F.sum(when(col("word").isNull(), col("times")))
    counts, corpus_stats = stored_and_measured(
        counts.groupBy("word").agg(F.sum("times").alias("times")), words=total_words
    )

    item_window = Window.partitionBy("item")
    prior = when(col("length") >= _MAX_SHORT_ITEM_WORDS, _PRIOR_WORDS).otherwise(1)
    word_prob = (coalesce("times", lit(0)) + 1) / (
        prior.cast("long") + (corpus_stats["words"] or 0)
    )
    lead_probs = [
        coalesce(lead(word_prob, offset).over(item_window.orderBy("place")), lit(1.0))
        for offset in range(5)
    ]
    seed_probs = array(
        *[
            reduce(mul, (lead_probs[offset] for offset in pattern))
            for pattern in _SEED_PATTERNS
        ]
    )
    scored_tokens = lookup_join(
        item_tokens, counts, ["word"], "left", ["item", "place"]
    ).withColumn("chances", seed_probs)
    seeds = scored_tokens.select(
        "item",
        "place",
        "length",
        inline(arrays_zip("seeds", "chances")).alias("seed", "chance"),
    )
    seeds = _with_item_frequency(stored(seeds.filter(col("seed") != 0)), "seed")
    max_items = greatest(F.min("items").over(item_window), lit(_MAX_ITEMS_PER_SEED))
    seeds = seeds.withColumn("is_own", col("items") <= max_items).filter("is_own")

    rarity_window = item_window.orderBy("chance", "place", "seed")
    in_rarer_half = (percent_rank().over(rarity_window) <= 0.5) | (
        row_number().over(rarity_window) <= _MIN_SEEDS
    )
    is_rare = (col("chance") <= max_probability) | (
        in_rarer_half & (col("length") > _MAX_SHORT_ITEM_WORDS)
    )
    rare_seeds = (
        seeds.withColumn("is_rare", is_rare)
        .filter("is_rare")
        .select("seed", "item", "length", "place")
    )
    exact_seeds = item_tokens.filter(col("whole") != 0).select(
        "whole", "item", "length", "place"
    )
    return (
        rare_seeds.union(exact_seeds)
        .groupBy("seed", "item", "length")
        .agg(F.min("place").alias("place"))
    )


def _extract_passages(
    wanted: _BloomFilter,
    sufficient: _BloomFilter,
    shapes: Sequence[Sequence[int]],
    texts: pa.Array,
) -> pa.ListArray:
    """Extract passages around clusters of seed hits, padded with a margin that the alignment can extend into."""
    words, hits = _tokenize_normalized(texts), []
    short_idx, exact_seeds = _exact_match_seeds(words)
    for starts, hashes in [
        *map(words.shaped, shapes),
        (words.bounds[short_idx], exact_seeds),
    ]:
        is_hit = wanted.passes(hashes)
        hits.append((starts[is_hit], hashes[is_hit]))
    starts, hashes = map(np.concatenate, zip(*hits))
    order = np.argsort(starts)
    starts = starts[order]
    hashes = hashes[order].view(np.int64)
    text_idx = words.owners[starts]
    is_boundary = (np.diff(starts) > _MARGIN_WORDS) | (np.diff(text_idx) > 0)
    cluster_offsets = np.concatenate(
        [[0], np.flatnonzero(is_boundary) + 1, [len(starts)]]
    )
    cluster_scores = np.diff(
        np.append(0, np.cumsum(np.where(sufficient.passes(hashes), _MIN_SEEDS, 1)))[
            cluster_offsets
        ]
    )
    passages: list[list[dict]] = [[] for _ in range(len(texts))]
    for cluster in np.flatnonzero(cluster_scores >= _MIN_SEEDS):
        first, end = cluster_offsets[cluster : cluster + 2]
        text_start, text_end = words.bounds[text_idx[first] : text_idx[first] + 2]
        low = max(starts[first] - _MARGIN_WORDS, text_start)
        high = min(starts[end - 1] + _MARGIN_WORDS, text_end)
        passage = {
            "first_word": low - text_start,
            "words": words.hashes[low:high].view(np.int64),
            "seeds": hashes[first:end],
            "places": starts[first:end] - low,
        }
        passages[text_idx[first]].append(passage)
    int64_list_type = pa.list_(pa.int64())
    fields = {
        "first_word": pa.int64(),
        "words": int64_list_type,
        "seeds": int64_list_type,
        "places": int64_list_type,
    }
    return pa.array(passages, pa.list_(pa.struct(fields)))


def _find_candidate_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``item``, the ``first_word`` offset and ``words`` for each passage with enough seed hits for an item."""
    is_short = col("length") <= _MAX_SHORT_ITEM_WORDS
    seeds, seed_stats = stored_and_measured(
        seeds, lengths=collect_set(when(is_short, col("length")))
    )
    shapes = sorted(
        {*_SEED_PATTERNS, *(tuple(range(length)) for length in seed_stats["lengths"])}
    )
    filters = _BloomFilter.of(seeds.select("seed")), _BloomFilter.of(
        seeds.filter(is_short).select("seed")
    )
    passages_col = per_text(
        partial(_extract_passages, *filters, shapes),
        f"array<struct<{_PASSAGE_SCHEMA}>>",
    )
    passages = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", passages_col.alias("passages")
    )
    passages = passages.select("doc_id", inline("passages"))
    passages = stored(passages.withColumn("passage", monotonically_increasing_id()))

    seed_hits = passages.select(
        "passage", inline(arrays_zip("seeds", "places")).alias("seed", "found_at")
    )
    item_start = col("found_at") - col("place")
    candidates = (
        lookup_join(seed_hits, seeds, ["seed"], "inner", ["passage", "found_at"])
        .groupBy("passage", "item", "length")
        .agg(
            count("*").alias("hits"),
            F.min(item_start).alias("earliest"),
            F.max(item_start).alias("latest"),
        )
        .filter((col("hits") >= _MIN_SEEDS) | is_short)
    )
    # A single passage may contain an entire leaked test set, so slice it to the span around each item's seed hits.
    slice_start = greatest(col("earliest") - _MARGIN_WORDS, lit(0))
    slice_length = col("latest") + col("length") + _MARGIN_WORDS - slice_start
    words = F.slice(
        "words", slice_start.cast("int") + 1, slice_length.cast("int")
    ).alias("words")
    first_word = (col("first_word") + slice_start).alias("first_word")
    return candidates.join(passages, "passage").select(
        "doc_id", "item", first_word, words
    )


def align(
    item: np.ndarray, passage: np.ndarray, weights: np.ndarray | None = None
) -> tuple[int, int, int, int]:
    """Return the best local alignment's score, matched word count, and start and end offsets in the passage.

    Rewards and penalties scale with each item word's integer weight; insertion penalties scale with the mean weight.
    Only one row of the DP table is kept in memory. Each cell packs score, match count and start offset into one integer,
    so taking a maximum propagates all three, and a cumulative maximum resolves gaps along the row.
    """
    weights = np.ones(len(item), np.int64) if weights is None else weights
    start, misaligned = divmod(passage.tobytes().find(item.tobytes()), item.itemsize)
    if not misaligned:
        # Fast path: an exact match is always optimal.
        return _MATCH * int(weights.sum()), len(item), start, start + len(item)
    initial_row = np.arange(len(passage) + 1)
    match_unit = len(initial_row)
    score_unit = match_unit * (min(len(item), len(passage)) + 1)
    gap_costs = initial_row * (-_GAP * score_unit * max(round(weights.mean()), 1))
    row, best_cell, end = initial_row, 0, 0
    for word, scaled_weight in zip(item.tolist(), (weights * score_unit).tolist()):
        substitution_scores = np.where(
            passage == word,
            _MATCH * scaled_weight + match_unit,
            _MISMATCH * scaled_weight,
        )
        cells = np.maximum(initial_row, row + _GAP * scaled_weight)
        cells[1:] = np.maximum(cells[1:], row[:-1] + substitution_scores)
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        position = int(row.argmax())
        if row[position] // match_unit > best_cell // match_unit:
            best_cell, end = int(row[position]), position
    return (
        best_cell // score_unit,
        best_cell % score_unit // match_unit,
        best_cell % match_unit,
        end,
    )


def _align_pairs(items: pa.Array, passages: pa.Array, weights: pa.Array) -> pa.Array:
    alignments = [
        align(*(column.values.to_numpy() for column in pair))
        for pair in zip(items, passages, weights)
    ]
    score, matched, start, end = np.array(alignments, np.int64).reshape(-1, 4).T
    return to_struct_array(score=score, matched=matched, start=start, end=end)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    verbatim_words: int = 13,
    max_probability: float = 1e-7,
) -> DataFrame:
    """Return one row per match between a corpus passage and a benchmark item.

    The columns are ``doc_id``, ``item_id``, the span's ``first_word`` and ``end_word``, its ``matched_words``, and
    ``similarity``, the alignment score as a fraction of an exact match's. A passage matches if at least eight words
    or the whole item align, and it reaches either ``min_similarity`` or the score of ``verbatim_words`` copied words.
    An item of up to three words always matches a document with exactly those words, and matches inside longer
    documents unless the probability of its words co-occurring by chance exceeds ``max_probability``.

    Matching ignores case and punctuation. Null texts, items with no words and documents with a null id never match,
    and an empty input yields no rows. Rows with duplicate ids are all searched, and extra columns are ignored
    regardless of name. Neither table has to fit in memory.
    """
    prepare_workers(docs.sparkSession)
    token_schema = "word: bigint, size: double, phrase: bigint, seeds: array<bigint>, whole: bigint"
    parsed_items = benchmark.select(
        "item_id",
        per_text(_parse_items, f"array<struct<{token_schema}>>").alias("words"),
    )
    with working_steps() as persist_result:
        parsed_items = stored(parsed_items.withColumn("item", xxhash64("words.word")))
        distinct_items = parsed_items.dropDuplicates(["item"]).withColumn(
            "length", size("words")
        )
        item_tokens = distinct_items.select(
            "item", "length", posexplode("words").alias("place", "entry")
        )
        item_tokens = stored(item_tokens.select("item", "length", "place", "entry.*"))

        candidates = stored(
            _find_candidate_passages(
                docs, _select_rare_seeds(docs, item_tokens, max_probability)
            )
        )
        candidates = lookup_join(
            candidates,
            stored(_compute_item_weights(item_tokens)),
            ["item"],
            "inner",
            ["doc_id", "first_word"],
        )
        align_udf = arrow_udf(
            _align_pairs, "score bigint, matched bigint, start bigint, end bigint"
        )
        candidates = candidates.withColumn(
            "best", align_udf.asNondeterministic()("item_words", "words", "weights")
        )

        score = col("best.score") / _MATCH
        matched = col("best.matched")
        similarity = score / aggregate(
            "weights", lit(0).cast("long"), lambda total, weight: total + weight
        )
        meets_threshold = (similarity >= min_similarity) | (
            score >= _FULL_WEIGHT * verbatim_words
        )
        leaks = candidates.filter(
            meets_threshold
            & (matched >= least(size("weights"), lit(_MIN_MATCHED_WORDS)))
        ).select(
            "doc_id",
            "item",
            (col("first_word") + col("best.start")).alias("first_word"),
            (col("first_word") + col("best.end")).alias("end_word"),
            matched.alias("matched_words"),
            similarity.alias("similarity"),
        )
        item_id_lookup = stored(parsed_items.select("item", "item_id").distinct())
        leaks_with_ids = lookup_join(
            stored(leaks), item_id_lookup, ["item"], "inner", ["doc_id", "first_word"]
        )
        return persist_result(
            leaks_with_ids.select("doc_id", "item_id", *leaks.columns[2:])
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the best match's ``similarity`` and ``item_id`` for each row of ``docs``.

    Ties are broken by the smallest item id. Clean documents have 0 items, similarity 0 and a null ``item_id``.
    """
    leak_summary = leaks.groupBy("doc_id").agg(
        size(collect_set("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
    )
    joined_df = (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return joined_df.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
        "item_id",
    )


def filter_uncontaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``leaks``, unchanged."""
    return exclude_doc_ids(docs, stored(leaks.select("doc_id").distinct()))
