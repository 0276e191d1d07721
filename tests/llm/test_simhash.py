"""Compare SimHash fingerprints with bitwise majority votes, and groups with brute-force search."""

import random

import pytest
import xxhash

from statmirror.llm import jobs, simhash
from statmirror.llm.components import connected_components
from statmirror.llm.tables import read_table
from statmirror.llm.tiles import build_pair_tiles
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    split_ascii_words,
    make_df,
    find_component_min_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def compute_expected_simhash(text):
    words = split_ascii_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def compute_expected_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [compute_expected_simhash(row[1]) for row in rows]
    min_ids = find_component_min_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [
        (doc_id, f"{value:016x}", root)
        for doc_id, value, root in zip(ids, fingerprints, min_ids)
    ]


def make_near_duplicates():
    return [
        (100 - n, f"{generate_text(n % 3, 900)} {generate_text(n, n % 7)}")
        for n in range(45)
    ] + EDGE_CASE_DOCS


def test_groups_match_brute_force(spark):
    expected = compute_expected_groups(make_near_duplicates())
    assert len({row[2] for row in expected}) + 5 < len({row[1] for row in expected})
    docs = with_conflicting_columns(make_df(spark, make_near_duplicates()))
    assert_rows_equal(simhash.find_near_duplicate_groups(docs, chunk_rows=3), expected)


def test_job_matches_brute_force(spark, generated_dir):
    rows = read_table(spark, generated_dir, "documents").collect()
    assert_rows_equal(
        jobs.simhash_groups(spark, generated_dir), compute_expected_groups(rows)
    )


@pytest.mark.parametrize("distance, key_blocks", [(0, 1), (3, 1), (3, 3), (5, 2)])
def test_fingerprints_within_hamming_distance_share_blocking_key(distance, key_blocks):
    masks = simhash.block_masks(distance, key_blocks)
    rng = random.Random(1)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_each_pair_appears_in_exactly_one_bounded_tile(spark):
    df = make_df(
        spark, [(min(n // 60, 1) * n, n) for n in range(63)], "key int, node bigint"
    )
    actual_pairs = []
    for tile in build_pair_tiles(df, ["key"], df["node"], 10).collect():
        assert len(tile.left) < 20
        pairs = [
            (a, b)
            for a in tile.left
            for b in tile.right or tile.left
            if tile.right or a < b
        ]
        actual_pairs += [tuple(sorted(pair)) for pair in pairs]
    assert sorted(actual_pairs) == [(a, b) for a in range(60) for b in range(a + 1, 60)]


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(2).sample(range(-500, 500), 300)
    edges = list(zip(nodes[:150], nodes[1:151])) + [(999, node) for node in nodes[200:]]
    edges += [(7000, 7001), (7001, 7000), (8000, 8000)]
    expected = [
        (node, min(component))
        for component in (nodes[:151], [999, *nodes[200:]], [7000, 7001])
        for node in component
        if node != min(component)
    ]
    actual = connected_components(
        make_df(spark, edges, "node bigint, parent bigint"), 60
    )
    assert_rows_equal(actual, expected)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        row
        for row in make_near_duplicates()
        if row != (9007, "two texts for one id here")
    ]
    canonical_ids = {
        doc_id for doc_id, _, root in compute_expected_groups(rows) if doc_id == root
    }
    deduplicated = simhash.drop_near_duplicates(
        with_conflicting_columns(make_df(spark, make_near_duplicates()))
    )
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        {row for row in rows if row[0] in canonical_ids},
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_df(spark, [])).count() == 0
