"""Detect benchmark questions in a corpus, including variants with other numbers, names and units.

Each text is represented both verbatim and as a template with typed placeholders. Token windows from
both representations are hashed and joined with the benchmark's windows. The windows that a text
shares with an item at one alignment form a passage. A passage matches if its slots are consistent:
names and units map one-to-one between the item and the text. Numbers may change freely.

A text's candidate windows, those that pass the benchmark's Bloom filter, form its excerpt. Excerpts
are deduplicated before the join, so a phrase shared by many texts and many items does not cause a
many-to-many join explosion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from statmirror.llm.batches import TokenizedTexts, lengths_to_offsets, iter_text_blocks
from statmirror.llm.tables import drop_documents, checkpoint_step, text_or_empty
from statmirror.llm.templates import (
    LITERAL,
    NAME,
    UNIT,
    TokenFeatures,
    compute_token_features,
    split_tokens,
)
from statmirror.operators.joins import join_materialized

_BLOCK_BYTES = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_BITS_PER_WINDOW = 512
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_SHIFTS = (0, 32)
_MATCH_DETAIL_COLUMNS = ("item_id", "matched_tokens", "verbatim_tokens", "coverage")
_WINDOW_SCHEMA = (
    "text_hash bigint, tokens int, verbatim boolean, size int, hash bigint, start int, "
    "slots array<struct<place: int, value: bigint>>"
)


class ContaminationRules(NamedTuple):
    """Thresholds for flagging a text as contaminated with a benchmark item.

    Windows have `window` tokens; a shorter item forms a single window. A window needs at least
    `min_literals` non-placeholder tokens. The fraction of consistent slots in a passage must be at
    least `min_consistency`. Together, the passages must cover at least `min_tokens` of the item's
    tokens or a `min_coverage` fraction of them.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.85
    min_tokens: int = 13
    min_coverage: float = 0.6


def _window_hashes(
    token_hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the polynomial rolling hashes of all windows of that size."""
    rolling_hashes = np.zeros(len(token_hashes) + 1, np.uint64)
    for size in range(1, min(max(sizes, default=0), len(token_hashes)) + 1):
        rolling_hashes = rolling_hashes[:-1]
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += token_hashes[size - 1 :]
        if size in sizes:
            yield size, rolling_hashes


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes.

    The filter size is capped, so very large benchmarks have a higher false positive rate.
    """
    num_bits = min(
        1 << (_BLOOM_BITS_PER_WINDOW * (windows_df.count() + 1)).bit_length(),
        _MAX_BLOOM_BITS,
    )
    bit_indices = (
        shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_SHIFTS
    )
    bitset_words = (
        windows_df.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter `sieve`."""
    indices = None
    for shift in _BLOOM_SHIFTS:
        bit_indices = (hashes >> np.uint64(shift)).astype(np.uint32) & np.uint32(
            8 * len(sieve) - 1
        )
        hits = np.flatnonzero(
            sieve[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        )
        hashes = hashes[hits]
        indices = hits if indices is None else indices[hits]
    return indices


def _describe_valid_windows(
    tokenized: TokenizedTexts,
    features: TokenFeatures,
    positions: np.ndarray,
    size: int,
    min_literals: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Select the windows that lie within one text and have at least `min_literals` literal tokens.

    Return their positions in the block, text indices, start offsets within the text, and slots.
    """
    offsets = lengths_to_offsets(tokenized.lengths)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    codes = np.lib.stride_tricks.sliding_window_view(tokenized.codes, size)[positions]
    literal_counts = (features.kinds[codes] == LITERAL).sum(axis=1)
    is_valid = (positions + size <= offsets[text_indices + 1]) & (
        literal_counts >= min_literals
    )
    positions = positions[is_valid]
    text_indices = text_indices[is_valid]
    codes = codes[is_valid]
    starts = (positions - offsets[text_indices]).astype(np.int32)
    is_slot = np.isin(features.kinds[codes], (NAME, UNIT))
    slots = pa.record_batch(
        {
            "place": (starts[:, None] + np.arange(size, dtype=np.int32))[is_slot],
            "value": features.values[codes[is_slot]].view(np.int64),
        }
    )
    slot_offsets = lengths_to_offsets(is_slot.sum(axis=1)).astype(np.int32)
    return (
        positions,
        text_indices,
        starts,
        pa.ListArray.from_arrays(slot_offsets, slots.to_struct_array()),
    )


def _extract_windows(
    min_literals: int,
    sizes: Sequence[int],
    sieve: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
):
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokenized = split_tokens(block["text"])
        for verbatim, features in zip(
            (True, False), compute_token_features(tokenized.vocabulary)
        ):
            for size, hashes in _window_hashes(features.hashes[tokenized.codes], sizes):
                positions = (
                    np.arange(len(hashes))
                    if sieve is None
                    else _probe_bloom_filter(sieve.value, hashes)
                )
                positions, text_indices, starts, slots = _describe_valid_windows(
                    tokenized, features, positions, size, min_literals
                )
                yield pa.record_batch(
                    {
                        "text_hash": block["text_hash"].take(text_indices),
                        "tokens": tokenized.lengths[text_indices].astype(np.int32),
                        "verbatim": np.full(len(positions), verbatim),
                        "size": np.full(len(positions), size, np.int32),
                        "hash": hashes[positions].view(np.int64),
                        "start": starts,
                        "slots": slots,
                    }
                )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _select_hashed_texts(df: DataFrame) -> DataFrame:
    return df.select(_text_hash(), text_or_empty().alias("text"))


def _collect_array_union(array_col: str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _is_consistent(slots: Column, min_consistency: float) -> Column:
    """Check whether the fraction of consistent slots is at least `min_consistency`.

    A slot is consistent if its value first appears in the same slot in both the item and the text.
    """
    consistent_slots = F.filter(
        slots,
        lambda slot: array_position(slots["expected"], slot["expected"])
        == array_position(slots["found"], slot["found"]),
    )
    return F.size(consistent_slots) >= min_consistency * F.size(slots)


def _build_benchmark_windows(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    sizes = range(min(rules.min_literals, rules.window), rules.window + 1)
    return checkpoint_step(
        _select_hashed_texts(benchmark)
        .distinct()
        .mapInArrow(
            partial(_extract_windows, rules.min_literals, sizes, None), _WINDOW_SCHEMA
        )
        .filter(col("size") == least("tokens", lit(rules.window)))
        .toDF(
            "item_hash",
            "tokens",
            "verbatim",
            "size",
            "hash",
            "item_start",
            "item_slots",
        )
    )


def _find_candidate_excerpts(
    docs: DataFrame, item_windows_df: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each distinct text's candidate `windows` and their hash, `excerpt`.

    Window start offsets are relative to the text's first candidate window.
    """
    sizes = [size for (size,) in item_windows_df.select("size").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df)
    )
    window = struct("start", "verbatim", "size", "hash", "slots")
    first_window = col("found")[0]
    relative_windows = transform(
        "found", lambda w: w.withField("start", w["start"] - first_window["start"])
    )
    return checkpoint_step(
        _select_hashed_texts(docs)
        .mapInArrow(
            partial(_extract_windows, rules.min_literals, sizes, bloom_filter),
            _WINDOW_SCHEMA,
        )
        .groupBy("text_hash")
        .agg(sort_array(collect_set(window)).alias("found"))
        .select("text_hash", relative_windows.alias("windows"))
        .withColumn("excerpt", xxhash64("windows"))
    )


def _match_excerpts(
    excerpts_df: DataFrame, item_windows_df: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per distinct (`excerpt`, item) pair that meets the contamination thresholds."""
    excerpt_windows_df = (
        excerpts_df.select("excerpt", "windows")
        .distinct()
        .select("excerpt", inline("windows"))
    )
    item_start = col("item_start")
    matches_df = join_materialized(
        excerpt_windows_df, item_windows_df, ["verbatim", "size", "hash"], "inner"
    ).select(
        "excerpt",
        "item_hash",
        "tokens",
        "verbatim",
        (col("start") - item_start).alias("shift"),
        sequence(item_start, item_start + col("size") - 1).alias("places"),
        zip_with(
            "item_slots",
            "slots",
            lambda item_slot, text_slot: struct(
                item_slot["place"],
                item_slot["value"].alias("expected"),
                text_slot["value"].alias("found"),
            ),
        ).alias("slots"),
    )
    passages_df = (
        matches_df.groupBy("excerpt", "item_hash", "tokens", "verbatim", "shift")
        .agg(
            _collect_array_union("places").alias("places"),
            sort_array(_collect_array_union("slots")).alias("slots"),
        )
        .filter(_is_consistent(col("slots"), rules.min_consistency))
        .withColumn("copied", when(col("verbatim"), col("places")))
    )
    matched_tokens = col("matched_tokens")
    return (
        passages_df.groupBy("excerpt", "item_hash", "tokens")
        .agg(
            F.size(_collect_array_union("places")).alias("matched_tokens"),
            F.size(_collect_array_union("copied")).alias("verbatim_tokens"),
        )
        .withColumn("coverage", matched_tokens / col("tokens"))
        .filter(
            (matched_tokens >= rules.min_tokens)
            | (col("coverage") >= rules.min_coverage)
        )
    )


def _summarize_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return `n_items` and the details of the `best` match for each contaminated `text_hash`."""
    item_windows_df = _build_benchmark_windows(benchmark, rules)
    excerpts_df = _find_candidate_excerpts(docs, item_windows_df, rules)
    item_ids_df = (
        benchmark.groupBy(_text_hash())
        .agg(F.min("item_id"))
        .toDF("item_hash", "item_id")
    )
    best_match = F.min(
        struct((-col("matched_tokens")).alias("rank"), *_MATCH_DETAIL_COLUMNS)
    )
    summary_df = checkpoint_step(
        _match_excerpts(excerpts_df, item_windows_df, rules)
        .join(item_ids_df, "item_hash")
        .groupBy("excerpt")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    return checkpoint_step(
        join_materialized(excerpts_df.drop("windows"), summary_df, "excerpt", "inner")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag whether each row of `doc_id` and `text` is `contaminated` with `benchmark` items.

    The output also includes `n_items` and, for the item with the most matched tokens, `item_id`,
    `matched_tokens`, `verbatim_tokens` (fewer if the question was re-parameterised) and `coverage`.
    Ties go to the smallest item ID. Only windows passing the benchmark's Bloom filter are shuffled.

    Null and empty texts are never flagged, and items with fewer than `min_literals` tokens never
    match. Long texts are scanned in full. The result depends only on the text, so duplicate rows
    and rows with a null ID each get a result. Duplicate items count once. An empty benchmark flags
    no rows.
    """
    matches_df = _summarize_matches(docs, benchmark, rules)
    return join_materialized(
        docs.select("doc_id", _text_hash()), matches_df, "text_hash", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in _MATCH_DETAIL_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    return drop_documents(
        docs,
        _text_hash(),
        _summarize_matches(docs, benchmark, rules).select("text_hash"),
    )
