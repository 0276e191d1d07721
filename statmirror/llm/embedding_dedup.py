"""Embedding near-duplicate detection using tiled int8 dot products with error bounds.

A unit vector x is represented as s * q + e, where q is an int8 vector, s is a scale and e is a
residual with known norm |e|. By the Cauchy-Schwarz inequality, the cosine similarity of x and y is
within |e| + |f| + |e| * |f| of their scaled int8 dot product, where f is the residual of y.

The first pass shuffles only quantised vectors and finds the candidates in each tile. The second
pass fetches the original vectors for those candidates and verifies the candidate pairs in double
precision. The result is identical to an exact all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from statmirror.llm.components import label_components, compute_star_links
from statmirror.llm.tables import checkpoint_step
from statmirror.llm.tiles import build_pair_tiles
from statmirror.operators.joins import join_materialized

_MAX_QUANTISED_VALUE = 127
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_ROWS = 256


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised to int8, with a scale and an L2 error bound for each row."""

    values: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two (an exact operation) to avoid overflow or underflow in norms."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise rows and quantise them to int8. Rows must be finite and non-zero."""
    vectors = _rescale_vectors(vectors)
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / _MAX_QUANTISED_VALUE
    values = np.rint(normalised / scales[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(normalised - values * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(values, scales, errors)


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors | None, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and candidate pair mask for each block of `left` rows.

    A pair is a candidate if the upper bound on its cosine similarity is at least `threshold`.
    If `right` is None, each row is compared with the subsequent rows of `left`.
    """
    targets = left if right is None else right
    # float32 arithmetic is exact for integers below 2 ** 24 and much faster than integer matmul.
    dtype = (
        np.float32
        if left.values.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    target_matrix = targets.values.astype(dtype).T
    for start in range(0, len(left.values), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        upper_bounds = (
            left.values[block].astype(dtype) @ target_matrix
        ) * targets.scales
        upper_bounds *= left.scales[block, None]
        upper_bounds += np.outer(1 + left.errors[block], 1 + targets.errors)
        is_candidate = upper_bounds >= 1 + threshold
        yield start, np.triu(is_candidate, start + 1) if right is None else is_candidate


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _quantise_batches(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for width in pc.unique(batch["width"]).to_pylist():
            rows = batch.filter(pc.equal(batch["width"], width))
            quantised = quantise(_to_matrix(rows["embedding"]).astype(np.float64))
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("label", "width", "node")},
                    "values": pa.ListArray.from_arrays(
                        offsets, quantised.values.ravel()
                    ),
                    "scale": quantised.scales,
                    "error": quantised.errors,
                }
            )


def _unpack_tile_side(side: pa.ListScalar) -> tuple[np.ndarray, QuantisedVectors]:
    node, values, scale, error = side.values.flatten()
    return node.to_numpy(), QuantisedVectors(
        _to_matrix(values), scale.to_numpy(), error.to_numpy()
    )


def _screen_tiles(threshold: float, batches: Iterator[pa.RecordBatch]):
    """Yield each tile's candidate nodes, keyed by the minimum node ID on each side of the tile."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            left_ids, left_codes = _unpack_tile_side(left)
            right_ids, right_codes = (
                _unpack_tile_side(right) if right.is_valid else (left_ids, None)
            )
            left_mask = np.zeros(len(left_ids), bool)
            right_mask = np.zeros(len(right_ids), bool)
            for start, is_candidate in find_candidate_pairs(
                left_codes, right_codes, threshold
            ):
                left_mask[start : start + len(is_candidate)] = is_candidate.any(axis=1)
                right_mask |= is_candidate.any(axis=0)
            if not right.is_valid:
                left_mask = left_mask | right_mask
                right_mask = np.zeros_like(right_mask)
            nodes = np.concatenate([left_ids[left_mask], right_ids[right_mask]])
            yield pa.record_batch(
                {
                    "row": np.full(len(nodes), left_ids.min()),
                    "column": np.full(len(nodes), right_ids.min()),
                    "on_left": np.arange(len(nodes)) < left_mask.sum(),
                    "node": nodes,
                }
            )


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs and return each matched node's link count and root within the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(_to_matrix(tile["embedding"]).astype(np.float64))
    norms = np.linalg.norm(vectors, axis=1)
    on_left = tile["on_left"].to_numpy()
    left_rows = np.flatnonzero(on_left)
    right_rows = left_rows if on_left.all() else np.flatnonzero(~on_left)
    right_codes = None if on_left.all() else quantise(vectors[right_rows])
    n_links = np.zeros(len(nodes), np.int64)
    all_rows = np.arange(len(nodes))
    parents = all_rows.copy()
    for start, is_candidate in find_candidate_pairs(
        quantise(vectors[left_rows]), right_codes, threshold
    ):
        edges = [(all_rows, parents)]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            source = left_rows[start + row]
            neighbours = right_rows[is_candidate[row]]
            cosines = (
                vectors[neighbours]
                @ vectors[source]
                / (norms[neighbours] * norms[source])
            )
            neighbours = neighbours[cosines >= threshold]
            n_links[source] += copies[neighbours].sum()
            n_links[neighbours] += copies[source]
            neighbour_roots = np.unique(parents[neighbours])
            edges.append((np.full(len(neighbour_roots), source), neighbour_roots))
        members, roots = compute_star_links(*map(np.concatenate, zip(*edges)))
        parents[members] = roots
    return pa.table({"node": nodes, "parent": nodes[parents], "links": n_links}).filter(
        n_links > 0
    )


def _is_valid_embedding(embedding: Column) -> Column:
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite & exists(embedding, lambda x: x != 0), lit(False))


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.93, chunk_rows: int = 2048
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`, `label`) rows with cosine similarity of at least `threshold`.

    Each output row has `n_links` (the number of directly matching rows), `component_id` (the
    minimum vec_id in its connected component) and `kept` (whether its vec_id is that minimum).
    Only vectors with the same label and dimension are compared. Identical vectors are deduplicated
    first, and each label is split into chunks of about `chunk_rows` rows.

    A row has no matches if its label or vec_id is null, or if its vector is null, empty, all zeros
    or contains a null or non-finite value. Rows with a null vec_id are marked as kept. The
    threshold is inclusive. Duplicate rows each produce an output row and match each other. Empty
    input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1: {threshold}")
    input_df = vectors_df.select(col("vec_id").cast("bigint"), "embedding", "label")
    is_comparable = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_valid_embedding(input_df["embedding"])
    )
    distinct_df = checkpoint_step(
        input_df.filter(is_comparable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    quantised_df = distinct_df.select(
        "label", size("embedding").alias("width"), "node", "embedding"
    )
    quantised_df = quantised_df.mapInArrow(
        _quantise_batches,
        f"label {dict(input_df.dtypes)['label']}, width int, node bigint, "
        "values array<tinyint>, scale double, error double",
    )
    vector_struct = struct("node", "values", "scale", "error")
    tiles_df = build_pair_tiles(
        checkpoint_step(quantised_df), ["label", "width"], vector_struct, chunk_rows
    )
    candidates_df = tiles_df.select("left", "right").mapInArrow(
        partial(_screen_tiles, threshold),
        "row bigint, column bigint, on_left boolean, node bigint",
    )
    matches_df = checkpoint_step(
        checkpoint_step(candidates_df)
        .join(distinct_df.select("node", "copies", "embedding"), "node")
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _verify_tile(threshold, tile),
            "node bigint, parent bigint, links bigint",
        )
    )
    components_df = label_components(
        distinct_df.select("node", "least_id"),
        matches_df.filter(col("node") != col("parent")),
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    duplicates_df = checkpoint_step(
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .filter(n_links > 0)
        .join(components_df, "node")
        .select("label", "embedding", n_links.alias("n_links"), "component_id")
    )
    input_df = input_df.withColumn("embedding", when(is_comparable, col("embedding")))
    component_id = coalesce("component_id", "vec_id")
    return join_materialized(
        input_df, duplicates_df, ["label", "embedding"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
