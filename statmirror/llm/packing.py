"""Training sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into pieces that fit in a sequence. The algorithm uses only the histogram of
piece lengths, whose size is independent of the corpus size. It produces packing patterns: lists of
piece lengths, each with a sequence count. The piece with rank r among those of the same length is
assigned to the r-th slot of that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statmirror.llm.batches import lengths_to_offsets, run_indices, iter_text_blocks
from statmirror.llm.encoder import SegmentEncoder, broadcast_tokenizer
from statmirror.llm.tables import (
    select_id_and_text,
    checkpoint_step,
    get_shuffle_partitions,
)

SEQUENCE_TOKENS = 2048
END_ID = 1

_ID_BYTES = 4
_BLOCK_BYTES = 16 << 20
_MIN_STRIPES = 256
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeat",
)


class PackingPattern(NamedTuple):
    """A layout of piece lengths shared by a group of sequences.

    `used` is the token count per sequence, `runs` is the run-length encoding of the piece lengths
    as (length, repeat) pairs, and `sequences` is the number of sequences with this layout.
    """

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeat: int, n_sequences: int) -> PackingPattern:
        """Return a pattern for `n_sequences` sequences with `repeat` pieces of `length` added."""
        runs = self.runs + ((length, repeat),)
        if self.runs and self.runs[-1][0] == length:
            runs = self.runs[:-1] + ((length, self.runs[-1][1] + repeat),)
        return PackingPattern(self.used + length * repeat, runs, n_sequences)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first into the shortest sequences, opening new ones when none fit."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_assigned),
                )
            remaining -= n_assigned
        # No existing sequence fits this length, so fill each new sequence before opening the next.
        n_full, remainder = divmod(remaining, capacity // length)
        for repeat, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if repeat and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(0, (), 0).extended(length, repeat, n_sequences),
                )
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, with the rank range it covers among pieces of that length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeat in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeat * pattern.sequences
            rows.append(
                (length, first_rank, next_rank[length], first_sequence, offset, repeat)
            )
            offset += length * repeat
        first_sequence += pattern.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
):
    encoder = None
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        encoder = encoder or SegmentEncoder(tokenizer.value)
        ids, token_counts = encoder.encode(block["text"])
        ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id).astype(
            "<u4", copy=False
        )
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(block)), piece_counts)
        starts = run_indices(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * _ID_BYTES),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_idx],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                ).cast("binary"),
            }
        )


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `end_id` and split every `capacity` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids` (token IDs as little-endian uint32). A document that fits in one sequence is never split.

    Null or empty text produces one piece containing only `end_id`. Duplicate rows and rows with a
    null doc_id each produce their own pieces. Empty input returns an empty DataFrame.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    return select_id_and_text(docs_df).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id), _PIECE_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Requires `doc_id`, `start` and a `length` between 1 and `capacity`; any other length raises
    ValueError. Existing `sequence_id` and `offset` columns are replaced and all others preserved.
    To avoid skew on common lengths, pieces of equal length are hash-bucketed into stripes and
    ranked by doc_id and start within each stripe.
    """
    spark = pieces_df.sparkSession
    n_stripes = max(_MIN_STRIPES, get_shuffle_partitions(spark))
    pieces_df = checkpoint_step(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("bigint"),
            pmod(xxhash64("doc_id", "start"), lit(n_stripes)).alias("stripe"),
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    stripe_counts_df = checkpoint_step(
        pieces_df.groupBy("length", "stripe").count().withColumn("before", rank_offset)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(
        stripe_counts_df.groupBy(valid_length).agg(F.sum("count")).collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The slot table is small enough to broadcast: each length adds at most two patterns, and each
    # pattern has fewer than sqrt(2 * capacity) runs.
    slots_df = broadcast(
        spark.createDataFrame(
            _build_slot_table(shortest_pack_first(histogram, capacity))
        )
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = col("before") + col("place") - 1
    slot = rank - col("first_rank")
    return (
        pieces_df.withColumn("place", row_number().over(stripe_window))
        .join(stripe_counts_df, ["length", "stripe"])
        .join(slots_df, "length")
        .filter((slot >= 0) & (rank < col("end_rank")))
        .select(
            "piece.*",
            (col("first_sequence") + call_function("div", slot, col("repeat"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % col("repeat") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `offsets`, `doc_ids` and `ids`.

    `offsets` marks the boundaries where the attention mask resets. Sequences are padded to
    `capacity` unless their length is a power of two, as those can be batched by length unpadded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
    )
