"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints that differ in at most k bits differ in at most k blocks
(Manku, Jain and Das Sarma, 2007). Fingerprints are joined on every possible combination of matching
blocks and then verified by Hamming distance, so there are no false negatives or false positives.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    lower,
    lpad,
    posexplode,
    struct,
    xxhash64,
)

from statmirror.llm.components import (
    LINK_SCHEMA,
    LINKS_PER_TASK,
    label_components,
    compute_star_links,
)
from statmirror.llm.tables import drop_documents, select_id_and_text, checkpoint_step
from statmirror.llm.tiles import build_pair_tiles
from statmirror.operators.joins import join_materialized
from statmirror.operators.ranking import first_per_group
from statmirror.sources.sieve import semi_join

BITS = 64
SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text by bitwise majority vote over its word shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "node": fingerprints})


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match on at least one."""
    num_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"cannot split {BITS} bits into {max_distance} + {key_blocks} blocks"
        )
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(bounds)]
    masks = [
        sum(combination) for combination in itertools.combinations(blocks, key_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_links(max_distance: int, batches: Iterator[pa.RecordBatch]):
    """Link each tile's fingerprints within `max_distance`, with at most one link per fingerprint."""
    for batch in batches:
        tile_links = []
        for left, right in zip(batch["left"], batch["right"]):
            left_nodes = left.values.to_numpy()
            right_nodes = right.values.to_numpy() if right.is_valid else left_nodes
            distance = np.bitwise_count(
                (left_nodes[:, None] ^ right_nodes).view(np.uint64)
            )
            left_idx, right_idx = np.nonzero(
                (distance <= max_distance) & (distance > 0)
            )
            if len(left_idx):
                tile_links.append(
                    compute_star_links(left_nodes[left_idx], right_nodes[right_idx])
                )
        if tile_links:
            node, parent = compute_star_links(*map(np.concatenate, zip(*tile_links)))
            yield pa.record_batch({"node": node, "parent": parent})


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 3, key_blocks: int = 3, chunk_rows: int = 1024
) -> DataFrame:
    """Return links connecting all fingerprints (distinct `node` values) within `max_distance` bits.

    Each join key consists of `key_blocks` blocks. The defaults produce 20 keys of about 32 bits,
    so unrelated fingerprints rarely collide, even with billions of rows.
    """
    masks = array(
        *(lit(mask).cast("bigint") for mask in block_masks(max_distance, key_blocks))
    )
    keyed = nodes.select("node", posexplode(masks).alias("choice", "mask"))
    # Hash collisions are harmless: they only add candidates to verify.
    bucket = xxhash64("choice", col("node").bitwiseAND(col("mask")))
    keyed = keyed.select(bucket.alias("bucket"), "node")
    tiles = build_pair_tiles(keyed, ["bucket"], col("node"), chunk_rows).select(
        "left", "right"
    )
    return tiles.mapInArrow(partial(_verify_links, max_distance), LINK_SCHEMA)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    chunk_rows: int = 1024,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return the hex `fingerprint` and `component_id` for each row of `doc_id` and `text`.

    The component id is the smallest doc_id reachable over links of at most `max_distance` differing
    bits. Fingerprints are deduplicated before the join, so exact copies add no join cost.

    Only ASCII letters are lowercased. A text shorter than a shingle forms a single shingle, and
    long texts are not truncated. Null and blank texts have fingerprint zero and are linked as
    usual. A tied vote sets the bit to zero. Duplicate rows are preserved. Rows with a null doc_id
    are linked but never supply the component id, which is null if all ids in the component are.
    Empty input returns an empty DataFrame.
    """
    fingerprints = select_id_and_text(docs).mapInArrow(
        partial(_compute_fingerprints, shingle_words), "doc_id bigint, node bigint"
    )
    fingerprints = checkpoint_step(fingerprints)
    nodes = checkpoint_step(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    links = link_fingerprints(nodes, max_distance, key_blocks, chunk_rows)
    components = checkpoint_step(
        label_components(nodes, links, links_per_task).drop("least_id")
    )
    return join_materialized(fingerprints, components, "node", "inner").select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id per near-duplicate group, with all its columns.

    Rows that share a doc_id count as one document, and the row whose text sorts first is kept. Rows
    with a null doc_id cannot be identified for removal and are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    doc_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("leads"), count("*").alias("copies")
    )
    duplicates = checkpoint_step(doc_stats.filter(~col("leads") | (col("copies") > 1)))
    doc_id = col("doc_id").cast("bigint")
    deduplicated = drop_documents(docs, doc_id, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = semi_join(
            docs.select(doc_id, struct("*").alias("doc")), repeated_ids
        )
        first_rows = first_per_group(
            repeated_docs, ["doc_id"], [asc_nulls_last("doc.text")]
        )
        deduplicated = deduplicated.unionByName(first_rows.select("doc.*"))
    return deduplicated
