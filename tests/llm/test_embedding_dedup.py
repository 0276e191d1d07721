"""Test quantised, tiled deduplication against a double-precision all-pairs reference."""

import math

import numpy as np
import pytest

from statmirror.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.support import make_df, find_component_min_ids, with_conflicting_columns
from tests.support.compare import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
EDGE_CASE_VECTORS = [
    (500 + 2 * case_index + copy_index, vector, label)
    for case_index, (vector, label) in enumerate(
        [
            (None, 1),
            ([], 1),
            ([0.0, 0.0], 1),
            ([1.0, None], 1),
            ([1.0, NAN], 1),
            ([-INF, 1.0], 1),
            ([1.0, 2.0], None),
            ([1.0, 2.0], 1),
            ([2.0**120, 2.0**121], 1),
            ([2.0**-140, 2.0**-139], 1),
            ([1.0, 2.0], 2),
            ([1.0, 2.0, 0.0], 1),
            ([1.0, 2.0, -0.0], 1),
        ]
    )
    for copy_index in range(2)
] + [(None, [1.0, 2.0], 1), (600, [-3.0, 1.0], 1), (600, [-3.0, 1.0], 1)]


def compute_expected_clusters(rows, threshold):
    def is_valid_row(vec_id, vector, label):
        is_complete = (
            vec_id is not None and label is not None and vector and None not in vector
        )
        return is_complete and all(map(math.isfinite, vector)) and any(vector)

    def is_near_duplicate(i, j):
        (_, x, x_label), (_, y, y_label) = rows[i], rows[j]
        if (
            i == j
            or not (valid_mask[i] and valid_mask[j])
            or (x_label, len(x)) != (y_label, len(y))
        ):
            return False
        return (
            math.fsum(p * q for p, q in zip(x, y)) / math.hypot(*x) / math.hypot(*y)
            >= threshold
        )

    valid_mask = [is_valid_row(*row) for row in rows]
    ids = [row[0] for row in rows]
    return [
        (
            ids[i],
            sum(is_near_duplicate(i, j) for j in range(len(rows))),
            cluster_id,
            cluster_id == ids[i],
        )
        for i, cluster_id in enumerate(find_component_min_ids(ids, is_near_duplicate))
    ]


@pytest.mark.parametrize("chunk_rows", [40, 2048])
def test_clusters_match_all_pairs_reference(spark, chunk_rows):
    rng = np.random.default_rng(3)
    # The noise puts many cosine similarities within the quantisation error of the threshold.
    embeddings = (
        rng.normal(size=(6, 16))[np.arange(420) % 6] + rng.normal(size=(420, 16)) * 0.38
    )
    embeddings[400:] = embeddings[:20]
    rows = [
        (i, vector, int(i % 5 == 0))
        for i, vector in enumerate(embeddings.astype("f4").tolist())
    ]
    rows += EDGE_CASE_VECTORS
    vectors_df = with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
    expected = compute_expected_clusters(rows, 0.93)
    assert sum(row[1] for row in expected) > 1000
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, chunk_rows=chunk_rows), expected
    )


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantisation_error_bound_holds_and_is_tight(width):
    embeddings = np.random.default_rng(width).standard_cauchy((300, width)) + 1
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    quantised = quantise(embeddings)
    assert quantised.values.dtype == np.int8
    for threshold in np.quantile(similarities, [0.1, 0.5, 0.99]):
        candidate_mask = np.vstack(
            [mask for _, mask in find_candidate_pairs(quantised, quantised, threshold)]
        )
        assert candidate_mask[similarities >= threshold].all()
        assert not candidate_mask[
            similarities < threshold - 5 * quantised.errors.max()
        ].any()


def test_similarity_threshold_is_inclusive(spark):
    vectors_df = make_df(
        spark, [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0)], EMBEDDING_SCHEMA
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, 0.6),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )
