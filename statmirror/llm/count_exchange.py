"""Aggregate counts by 64-bit key across a corpus and return the totals to each requester.

A request holds the keys and local counts of one requester (`asker`) for one shard, a range of the
key space. Each shard sums its requests and responds to each with totals in the same key order. Keys
are shuffled sorted and compressed, many per row, at about six bytes each.

With very many shards, each row would hold very few keys, so a requester addresses at most `fan_out`
shards. Beyond that, aggregation is hierarchical: groups of requesters (`team`) merge their requests
for a wide key range and forward them to its subranges. Each group then holds about `fan_out` rows,
regardless of data size or key skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

# Keys are counted separately per topic. Summing `counted_keys` over a topic's responses gives its
# number of distinct keys with a nonzero count.
REQUEST_SCHEMA = "topic int, shard bigint, asker bigint, gaps binary, counts binary"
RESPONSE_SCHEMA = (
    "topic int, shard bigint, asker bigint, totals binary, counted_keys bigint"
)


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, which groups similar bytes together."""
    byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    byte_width = max(1, math.ceil(int(numbers.max(initial=0)).bit_length() / 8))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(numbers)
    )
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes[:byte_width]
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of `pack` into unsigned 64-bit integers."""
    payload = packed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    numbers = np.zeros((byte_planes.shape[1], 8), np.uint8)
    numbers[:, : len(byte_planes)] = byte_planes.T
    return numbers.view("<u8").ravel()


def read_totals(answers: pa.Table) -> np.ndarray:
    """Decode the responses for one requester and topic into totals, in key order."""
    shard_totals = map(unpack, answers.sort_by("shard")["totals"])
    return np.concatenate([np.zeros(0, np.uint64), *shard_totals]).view(np.int64)


class _CountAggregator(NamedTuple):
    """Distinct keys and summed counts for a group of requests, with each request's key indices."""

    keys: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, questions: pa.Table) -> _CountAggregator:
        request_keys = [np.cumsum(unpack(deltas)) for deltas in questions["gaps"]]
        encoded = pc.dictionary_encode(pa.array(np.concatenate(request_keys)))
        indices = encoded.indices.to_numpy()
        counts = np.zeros(len(encoded.dictionary), np.uint64)
        np.add.at(
            counts, indices, np.concatenate(list(map(unpack, questions["counts"])))
        )
        end_offsets = np.cumsum(list(map(len, request_keys)))
        return cls(
            encoded.dictionary.to_numpy(), counts, np.split(indices, end_offsets[:-1])
        )

    def answers(
        self, questions: pa.Table, totals: np.ndarray, counted_keys: int
    ) -> pa.Table:
        return pa.table(
            {
                **{name: questions[name] for name in ("topic", "shard", "asker")},
                "totals": [pack(totals[indices]) for indices in self.places],
                "counted_keys": (np.arange(len(questions)) == 0) * counted_keys,
            }
        )


def _answer_requests(questions: pa.Table) -> pa.Table:
    aggregator = _CountAggregator.of(questions)
    return aggregator.answers(
        questions, aggregator.counts, np.count_nonzero(aggregator.counts)
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a response for each original request from the responses to the merged requests."""
    aggregator = _CountAggregator.of(questions)
    totals = np.empty(len(aggregator.keys), np.int64)
    totals[np.argsort(aggregator.keys)] = read_totals(answers)
    return aggregator.answers(
        questions, totals, pc.sum(answers["counted_keys"]).as_py()
    )


class Exchange(NamedTuple):
    """An aggregation tree of depth `levels` over the key space.

    Each level splits a key range into `fan_out` subranges. Leaf shards span `width` keys.
    """

    levels: int
    fan_out: int
    width: int

    @classmethod
    def over(cls, min_shards: int, max_fan_out: int) -> Exchange:
        """Create the exchange with the fewest levels that has at least `min_shards` shards."""
        levels = max(1, math.ceil(math.log(min_shards, max_fan_out)))
        fan_out = max(2, math.ceil(min_shards ** (1 / levels)))
        return cls(levels, fan_out, 2**64 // fan_out**levels + 1)

    def ask(
        self, topic: int, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build per-shard requests from distinct, ascending, unsigned keys and their local counts."""
        shard_ids = keys // np.uint64(self.width * self.fan_out ** (self.levels - 1))
        starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1))
        shard_slices = list(map(slice, starts, [*starts[1:], len(keys)]))
        deltas = (np.diff(keys[s], prepend=np.uint64(0)) for s in shard_slices)
        return pa.record_batch(
            {
                "topic": np.full(len(shard_slices), topic, np.int32),
                "shard": shard_ids[starts].view(np.int64),
                "asker": np.full(len(shard_slices), requester_id, np.int64),
                "gaps": pa.array(map(pack, deltas), pa.binary()),
                "counts": pa.array(
                    (pack(counts[s]) for s in shard_slices), pa.binary()
                ),
            }
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return one response per request, containing the global totals for its keys."""
        if self.levels == 1:
            return questions.groupBy("topic", "shard").applyInArrow(
                _answer_requests, RESPONSE_SCHEMA
            )
        next_level = self._replace(levels=self.levels - 1)

        def forward_requests(group: pa.Table) -> pa.Table:
            aggregator = _CountAggregator.of(group)
            topic = group["topic"][0].as_py()
            group_id = group["team"][0].as_py()
            order = np.argsort(aggregator.keys)
            return pa.table(
                next_level.ask(
                    topic, group_id, aggregator.keys[order], aggregator.counts[order]
                )
            )

        group_key = pmod(xxhash64("asker"), lit(self.fan_out**next_level.levels))
        grouped_requests = questions.withColumn("team", group_key).groupBy(
            "topic", "shard", "team"
        )
        responses_df = next_level.answer(
            grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        responses_df = responses_df.withColumn(
            "range", floor(col("shard") / self.fan_out)
        )
        grouped_responses = responses_df.groupBy("topic", "range", "asker")
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            _relay_responses, RESPONSE_SCHEMA
        )
