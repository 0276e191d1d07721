"""Compare incrementally updated token counts with a full re-encoding of the edited text."""

import random

from pyspark.sql.functions import col, lit, when

from statmirror.llm.token_counts import apply_edits, attach_edits, build_token_trees
from tests.llm.support import (
    EDGE_CASE_DOCS,
    generate_edge_case_text,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

EDIT_LOG_SCHEMA = "doc_id bigint, sequence int, start int, end int, replacement string"


def apply_edit_log(spark, trees, edit_log):
    return apply_edits(attach_edits(trees, make_df(spark, edit_log, EDIT_LOG_SCHEMA)))


def test_counts_match_tokenizer(spark, encode):
    trees = build_token_trees(with_conflicting_columns(make_df(spark, EDGE_CASE_DOCS)))
    expected = [(doc_id, len(encode(text))) for doc_id, text in EDGE_CASE_DOCS]
    assert_rows_equal(trees.select("doc_id", "n_tokens"), expected)
    unchanged = apply_edit_log(spark, with_conflicting_columns(trees), []).filter(
        "encoded_chars = 0"
    )
    assert_rows_equal(unchanged.select("doc_id", "n_tokens"), expected)


def test_random_edits_over_two_batches(spark, encode, tmp_path):
    rng = random.Random(6)
    texts = {doc_id: generate_edge_case_text(rng, 40) for doc_id in range(500)}
    trees = build_token_trees(make_df(spark, texts.items()))
    for batch in range(2):
        edit_log = []
        for doc_id in texts:
            for sequence in range(rng.randint(0, 12)):
                start = rng.randint(0, len(texts[doc_id]))
                end = start + rng.choice([0, 1, 2, 5, 200])
                replacement = generate_edge_case_text(rng, rng.choice([0, 2, 30]))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
                edit_log.append((doc_id, sequence, start, end, replacement))
        apply_edit_log(spark, trees, edit_log).write.parquet(str(tmp_path / f"{batch}"))
        trees = spark.read.parquet(str(tmp_path / f"{batch}"))
        assert_rows_equal(
            trees.select("doc_id", "text", "n_tokens"),
            [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()],
        )


def test_edit_reencodes_only_nearby_text(spark, encode):
    text = generate_text(1, 30_000)
    trees = build_token_trees(make_df(spark, [(1, text)]))
    row = apply_edit_log(spark, trees, [(1, 0, 90_000, 90_003, "new words")]).first()
    assert (row.tokens_before, row.n_tokens) == (
        len(encode(text)),
        len(encode(row.text)),
    )
    assert row.encoded_chars < 50


def test_edge_case_edits(spark, encode):
    edit_log = [
        (1, 0, -9, 1, "X"),
        (2, 0, 99, 120, "!"),
        (3, 0, 4, None, "and "),
        (4, 0, 4, 1, "and "),
        (5, 0, 3, 7, None),
        (6, 0, None, 3, "lost"),
        *[(7, 0, 0, 0, "once ")] * 2,
        (8, 0, 0, 0, "b"),
        (8, 0, 0, 0, "a"),
        (8, None, 0, 0, "c"),
        (None, 0, 0, 0, "nowhere"),
        (77, 0, 0, 0, "nowhere"),
    ]
    texts = [
        "Xne two",
        "one two!",
        *["one and two"] * 2,
        "one",
        "one two",
        "once one two",
    ]
    trees = build_token_trees(
        make_df(spark, [(doc_id, "one two") for doc_id in range(1, 9)])
    )
    assert_rows_equal(
        apply_edit_log(spark, trees, edit_log).select("doc_id", "text", "n_tokens"),
        [
            (n, text, len(encode(text)))
            for n, text in enumerate([*texts, "bacone two"], start=1)
        ],
    )


def test_rebuilds_missing_or_stale_tree(spark, encode):
    trees = build_token_trees(make_df(spark, [(1, "old"), (2, "old")]))
    trees = trees.withColumns(
        {"text": lit("a newer text"), "tree": when(col("doc_id") == 1, col("tree"))}
    )
    counts = apply_edit_log(spark, trees, []).select("n_tokens", "encoded_chars")
    assert_rows_equal(counts, [(len(encode("a newer text")), 12)] * 2)


def test_empty_input(spark):
    assert (
        apply_edit_log(
            spark, build_token_trees(make_df(spark, [])), [(1, 0, 0, 0, "x")]
        ).count()
        == 0
    )
