"""Document scoring with a distributed, corpus-wide n-gram language model.

The model is never pruned, collected or broadcast. Texts are grouped into blocks, and each block's
distinct n-grams and local counts are hash-partitioned into shards. Each shard aggregates the counts
and returns the global totals to the requesting blocks. Each block then builds and traverses its
reachable part of the backoff automaton. An n-gram is sent only once per block, regardless of its
frequency. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from statmirror.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    distinct_ngrams,
)
from statmirror.llm.batches import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    run_sums,
    iter_text_blocks,
)
from statmirror.llm.count_exchange import (
    REQUEST_SCHEMA,
    Exchange,
    pack,
    read_totals,
    unpack,
)
from statmirror.llm.tables import (
    select_id_and_text,
    checkpoint_step,
    get_shuffle_partitions,
)

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trained array<boolean>, tokens bigint, train_tokens bigint, "
    "stream binary, words binary"
)
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _encode_blocks(block_bytes: int, batches: Iterator[pa.RecordBatch]):
    """Yield one row per block with its dictionary-encoded token stream and vocabulary hashes."""
    for block in iter_text_blocks(batches, block_bytes):
        tokenized = TokenizedTexts.split(pc.ascii_lower(block["text"]))
        # Assign small codes to frequent words for better compression. A space can never be a
        # word, so it represents the end token.
        by_frequency = np.argsort(
            -np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
        )
        codes = (np.argsort(by_frequency).astype(np.int32) + 1)[tokenized.codes]
        stream = np.insert(codes, lengths_to_offsets(tokenized.lengths), END_TOKEN)
        is_training = block["trained"].to_numpy(zero_copy_only=False)
        hashes = [
            hash_strings(pa.array([" "])),
            hash_strings(tokenized.vocabulary)[by_frequency],
        ]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "trained": pa.ListArray.from_arrays([0, len(block)], block["trained"]),
                "tokens": [len(stream) - 1],
                "train_tokens": [int((tokenized.lengths[is_training] + 1).sum())],
                "stream": [pack(stream)],
                "words": [pack(np.concatenate(hashes))],
            }
        )


def _decode_block(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, ...]:
    """Return a block's token stream, vocabulary hashes and token count per text."""
    stream = unpack(blocks["stream"][row]).astype(np.int32)
    return (
        stream,
        unpack(blocks["words"][row]),
        np.diff(np.flatnonzero(stream == END_TOKEN)),
    )


def _build_count_requests(
    length: int, exchange: Exchange, batches: Iterator[pa.RecordBatch]
):
    """Yield requests with each block's distinct n-grams and their local training counts.

    `length` is the n-gram order and is also used as the request topic.
    """
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            stream, word_hashes, lengths = _decode_block(batch, row)
            is_training = batch["trained"][row].values.to_numpy(zero_copy_only=False)
            train_token_mask = np.concatenate(
                [[False], np.repeat(is_training, lengths)]
            )
            ngrams = distinct_ngrams(stream, word_hashes, length)
            train_ngram_ids = ngrams.at[train_token_mask & (ngrams.at >= 0)]
            counts = np.bincount(train_ngram_ids, minlength=len(ngrams.hashes))
            yield exchange.ask(length, block_id, ngrams.hashes, counts)


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: float,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    stream, word_hashes, lengths = _decode_block(block, 0)
    counts = [
        read_totals(responses.filter(pc.equal(responses["topic"], n + 1)))
        for n in range(order)
    ]
    root_total = train_tokens + vocab_size + 1
    automaton = BackoffAutomaton.reachable_from(
        stream, word_hashes, counts, root_total, smoothing
    )
    unigram_counts = counts[0][distinct_ngrams(stream, word_hashes, 1).at[1:]]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": block["trained"][0].values,
            "n_tokens": lengths,
            "n_known": run_sums(unigram_counts > 0, lengths),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": run_sums(
                np.log10((unigram_counts + 1) / root_total), lengths
            ),
            "score": run_sums(automaton.traverse(stream), lengths),
        }
    )


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: float = 1000.0,
    block_bytes: int = 10 << 20,
    shard_tokens: int = 2_000_000,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Score each (`doc_id`, `text`) row with a model trained on the rows matching `is_training`.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each
    output row has `trained`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` (total
    training tokens), `score` (log10 probability), `base_score` (log10 probability under the add-one
    smoothed unigram model) and `perplexity`. `smoothing` is the number of times a context must
    occur for its counts to carry the same weight as the lower-order estimate. `block_bytes`,
    `shard_tokens` and `max_fan_out` control task size and do not affect results.

    Null text is treated as empty, and empty text contains only the end token. A block grows to fit
    an oversized text. A null `is_training` is treated as false. Duplicate rows and rows with a null
    doc_id are each counted and scored. If there are no training rows, all scores are 0. Empty input
    returns an empty DataFrame.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError(f"order and strength must be positive: {order}, {smoothing}")
    input_df = select_id_and_text(
        docs_df, coalesce(is_training, lit(False)).alias("trained")
    )
    blocks_df = input_df.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks_df = checkpoint_step(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    total_tokens, train_tokens = (
        n or 0 for n in blocks_df.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    )
    n_shards = max(
        get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(total_tokens / shard_tokens),
    )
    exchange = Exchange.over(n_shards, max_fan_out)
    # Process one n-gram order at a time so disk only has to hold the largest shuffle, not all.
    request_fns = (
        partial(_build_count_requests, length, exchange)
        for length in range(1, order + 1)
    )
    response_dfs = [
        checkpoint_step(exchange.answer(blocks_df.mapInArrow(fn, REQUEST_SCHEMA)))
        for fn in request_fns
    ]
    vocab_size = response_dfs[0].agg(F.sum("counted_keys")).first()[0] or 0
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(reduce(DataFrame.union, response_dfs).groupBy("asker"))
        .applyInArrow(
            lambda block, responses: _score_block(
                block, responses, order, smoothing, train_tokens, vocab_size
            ),
            _SCORE_SCHEMA,
        )
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )
