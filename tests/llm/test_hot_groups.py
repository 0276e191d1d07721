"""Test skew handling on a synthetic corpus in which half of the documents are identical."""

import pytest
from pyspark.sql.functions import col, format_string, translate, when

from statmirror.llm import decontamination, packing, pii, simhash
from statmirror.llm.tables import checkpoint_step
from statmirror.sources import sieve
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.test_scale import get_max_partition_fraction, plan_of, count_shuffled_rows

BENCHMARK_TEXT = generate_text(1, 20)


@pytest.fixture
def docs(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    unique_text = format_string("note to user%d@mail.example", "id")
    text = when(col("id") % 2 == 0, f"{BENCHMARK_TEXT} all@mail.example").otherwise(
        unique_text
    )
    return checkpoint_step(
        spark.range(0, 8000, 1, 8).select("id", text).toDF("doc_id", "text")
    )


def test_duplicate_group_is_spread_across_partitions(docs):
    groups = simhash.find_near_duplicate_groups(docs)
    assert (
        groups.filter("component_id = 0").count() == 4000
        and get_max_partition_fraction(groups) < 0.25
    )


def test_contaminated_duplicates_are_spread_across_partitions(spark, docs):
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string")
    results = decontamination.find_contamination(docs, benchmark)
    assert (
        results.filter("contaminated").count() == 4000
        and get_max_partition_fraction(results) < 0.25
    )


@pytest.fixture(params=["near_duplicates", "contaminated"])
def drop(request, spark):
    if request.param == "near_duplicates":
        return simhash.drop_near_duplicates
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string")
    return lambda docs: decontamination.drop_contaminated(docs, benchmark)


def test_drop_above_broadcast_threshold_does_not_shuffle_text(docs, drop):
    filtered = drop(docs)
    assert (
        count_shuffled_rows(filtered, "text") + count_shuffled_rows(filtered, "doc")
        == 0
    )
    assert filtered.filter("doc_id > 0").count() == 4000


def test_saturated_prefilter_keeps_same_edge_case_rows(
    spark, drop, set_conf, monkeypatch
):
    contaminated_rows = [
        (n, f"{BENCHMARK_TEXT} {generate_text(n // 2, 30)}") for n in range(400)
    ]
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_DOCS + contaminated_rows))
    expected = drop(docs).collect()
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sieve, "WORD_BITS", 1)
    assert_rows_equal(drop(docs), expected)


def test_shared_phrase_does_not_cause_join_explosion(spark):
    def make_texts_df(template, id_column):
        word = translate(col("id").cast("string"), "0123456789", "bcdfghjkpq")
        return (
            spark.range(5000)
            .select("id", format_string(template, word))
            .toDF(id_column, "text")
        )

    phrase = "which of the following is the best answer"
    benchmark = make_texts_df(f"{phrase} {'item%1$s ' * 9}", "item_id")
    docs = make_texts_df(f"text%s {phrase} here", "doc_id").union(benchmark.limit(1))
    contaminated = decontamination.find_contamination(docs, benchmark).filter(
        "contaminated"
    )
    assert [row.n_items for row in contaminated.collect()] == [1]


def test_frequent_email_replacement_uses_skew_join(docs):
    replaced = pii.replace_personal_data(docs, b"made up")
    assert len({row.text for row in replaced.collect()}) == 4001
    assert "skew=true" in plan_of(replaced)


def test_frequent_piece_length_is_ranked_across_partitions(docs):
    assert (
        get_max_partition_fraction(
            packing.assign_pieces_to_sequences(packing.split_into_pieces(docs))
        )
        < 0.25
    )
