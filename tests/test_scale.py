"""Scalability tests for large, skewed data: balanced partitions and efficient query plans."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number

from statmirror.operators import listings, observations, reconcile, yearly
from statmirror.operators.joins import materialize_and_join
from statmirror.operators.ranking import add_row_numbers
from statmirror.operators.releases import BestYearReport, LatestReleases
from statmirror.operators.timeline import Timeline
from statmirror.plans import (
    audits,
    mirroring,
    population,
    quality,
    releases,
    report_steps,
    series,
)
from statmirror.sources import data_files, sieve
from statmirror.sources.mirror import Mirror
from statmirror.sources.publisher import RecordedPublisher
from statmirror.sources.tables import read_table
from tests.support import awkward
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    make_df,
    make_observation,
    make_stored_object,
    write_tables,
)


def plan_of(rows):
    """Return the physical plan as text, or the final adaptive plan once `rows` is collected."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_shuffled_rows(rows, column):
    """Run the query and count the rows written by shuffles that include `column`."""

    def count_in_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffled_count = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if name == "Exchange" and column in node.schema().fieldNames():
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
        return shuffled_count

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan())


def get_max_partition_fraction(rows):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = rows.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


@pytest.fixture(autouse=True)
def whole_plans_and_partitions(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def hot_rows(spark):
    """Build skewed rows: two thirds share a key, timestamps repeat, some keys and values are null."""
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 100, 1)) as key",
        "timestamp_ntz'2021-03-01' + make_dt_interval(0, int(pmod(hash(id), 1200))) as time",
        "nullif(pmod(hash(id, 1), 5), 0) * id as value",
    )


@pytest.mark.parametrize("cut", ["by_time", "by_position"])
@pytest.mark.parametrize("step", ["with_previous", "with_number", "with_running_max"])
def test_timeline_matches_standard_window_without_partition_skew(hot_rows, step, cut):
    value_col = col("value")
    df = hot_rows.withColumn("place", col("id") * 10)
    window_expr, step_args = {
        "with_previous": (lag(value_col), [value_col]),
        "with_number": (row_number(), []),
        "with_running_max": (F.max(value_col), [value_col]),
    }[step]
    order_cols = {"by_time": ["time", "id"], "by_position": ["place"]}[cut]
    baseline_df = df.withColumn(
        "x", window_expr.over(Window.partitionBy("key").orderBy(*order_cols))
    )
    timeline = getattr(Timeline, cut)(["key"], *order_cols)
    timeline_df = getattr(timeline, step)(df, "x", *step_args)
    assert_rows_equal(timeline_df, baseline_df.collect())
    assert (
        get_max_partition_fraction(timeline_df)
        < 0.3
        < 0.6
        < get_max_partition_fraction(baseline_df)
    )


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    df = spark.range(8000).selectExpr("if(id % 3 > 0, 4000, id) as value")
    numbered_df = add_row_numbers(df, [desc("value")], "position")
    assert_rows_equal(
        numbered_df, enumerate(sorted((r.value for r in df.collect()), reverse=True), 1)
    )
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_lookup_uses_broadcast_or_skew_join_based_on_measured_size(hot_rows, set_conf):
    lookup_df = hot_rows.groupBy("key").agg(F.max("value").alias("highest"))
    assert "BroadcastHashJoin" in plan_of(
        materialize_and_join(hot_rows, lookup_df, "key")
    )

    set_conf("spark.sql.autoBroadcastJoinThreshold", "100")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined_df = materialize_and_join(hot_rows, lookup_df, "key")
    aggregated_df = joined_df.groupBy("key").agg(
        F.sum(col("highest") - col("value")), F.max("time")
    )
    assert len(joined_df.collect()) == 6000 and len(aggregated_df.collect()) == 100
    for plan in map(plan_of, (joined_df, aggregated_df)):
        assert "skew=true" in plan and "Broadcast" not in plan


def test_best_year_uses_partial_aggregation_two_shuffles_and_column_pruning(
    spark, generated_dir
):
    plan = plan_of(yearly.get_best_years(series.yearly_sum(spark, generated_dir)))
    assert plan.count("Exchange") == 2 and "Python" not in plan
    assert "partial_sum" in plan.split("Exchange")[-1]
    assert (
        "ReadSchema: struct<series_id:string,year:bigint,period:string,value:double>"
        in plan
    )


def test_peak_pushes_down_filter_and_avoids_global_sort(spark, generated_dir):
    observations_df = read_table(spark, generated_dir, "observations")
    plan = plan_of(observations.get_peak_row(observations_df, "X", "Q01"))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "StringContains(series_id,X)" in plan


def test_pages_and_files_are_parsed_once_without_shuffle(spark, generated_dir):
    pages_df = read_table(spark, generated_dir, "listing_pages")
    files_df = data_files.select_data_files(
        read_table(spark, generated_dir, "stored_objects")
    )
    pages_plan = plan_of(
        listings.explode_listed_files(listings.get_valid_pages(pages_df))
    )
    files_plan = plan_of(
        observations.filter_complete(data_files.parse_files(files_df).rows)
    )
    assert (
        pages_plan.count("regexp_extract_all(html") == 1
        and files_plan.count("split(line") == 1
    )
    assert not re.search("Exchange|Python", pages_plan + files_plan)


def test_sync_planning_does_not_read_bodies(spark, generated_dir):
    reconciled_df = mirroring.reconciled_files(spark, generated_dir)
    plan = plan_of(reconcile.plan_actions(reconciled_df, "base/"))
    assert "body" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_unchanged_and_unrequested_bodies_are_not_shuffled(
    spark, generated_dir, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    mirroring.mirror_sync(spark, generated_dir, str(tmp_path))
    store = Mirror.below(spark, str(tmp_path)).store
    assert count_shuffled_rows(store.read(), "body") == 0 and "body" not in plan_of(
        store.digests()
    )
    urls = read_table(spark, generated_dir, "origin_files").select("url").take(3)
    responses_df = RecordedPublisher(spark, generated_dir).answer(
        make_df(spark, "url string", urls)
    )
    assert count_shuffled_rows(responses_df, "body") == 3
    assert (
        count_shuffled_rows(audits.silent_content_changes(spark, generated_dir), "body")
        == 0
    )


def test_sync_rerun_does_not_read_unchanged_bodies(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **awkward.TABLES)
    first_run_df = mirroring.mirror_sync(spark, data_dir, str(tmp_path)).filter(
        "action <> 'delete'"
    )
    digests = first_run_df.select("file", "bytes", "sha256").collect()
    corrupted_objects = [
        (key, modified_at, b"?") for key, modified_at, _ in awkward.STORED_OBJECTS
    ]
    write_tables(
        tmp_path / "data", **awkward.TABLES | {"stored_objects": corrupted_objects}
    )
    second_run_df = mirroring.mirror_sync(spark, data_dir, str(tmp_path))
    assert_rows_equal(second_run_df.select("file", "bytes", "sha256"), digests)


@pytest.mark.parametrize("word_bits", [3, sieve.WORD_BITS])
def test_joins_are_exact_with_saturated_bloom_filter(
    spark, monkeypatch, set_conf, word_bits
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    df = spark.range(900)
    keys_df = spark.range(0, 900, 3)
    assert_rows_equal(
        sieve.semi_join(df, keys_df), [(n,) for n in range(900) if n % 3 == 0]
    )
    assert_rows_equal(sieve.anti_join(df, keys_df), [(n,) for n in range(900) if n % 3])


def test_anti_join_keeps_null_keys_with_saturated_bloom_filter(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sieve, "WORD_BITS", 1)
    df = make_df(
        spark, "id bigint, name string", [(None, "a"), (None, "b"), (3, "c"), (-1, "d")]
    )
    assert_rows_equal(
        sieve.anti_join(df, spark.range(900)), [(None, "a"), (None, "b"), (-1, "d")]
    )


def test_single_series_batch_reads_only_affected_state(spark, generated_dir, tmp_path):
    observations_df = read_table(spark, generated_dir, "observations")
    batch_df = make_df(
        spark,
        "observations",
        [make_observation(awkward.HEADLINE_SERIES_ID, 2020, "Q01", 1.0)],
    )
    report = BestYearReport(spark, str(tmp_path))
    latest_releases = LatestReleases(spark, str(tmp_path))
    report.refresh("all", observations_df)
    affected_df = report.totals.add_and_read_affected(
        "one", yearly.to_quarter_totals(batch_df), ["series_id"]
    )
    assert len({file.split("/")[-2] for file in affected_df.inputFiles()}) == 1
    latest_releases.merge("all", observations_df)
    row_count = latest_releases.table.read().count()
    latest_releases.merge("one", batch_df)
    assert (
        count_shuffled_rows(latest_releases.table.read(), "value") == 2
        and latest_releases.table.read().count() == row_count
    )


@pytest.mark.parametrize("sizes", [(500, 1), (1, 500)])
def test_stored_releases_are_not_sorted_in_scan_stage(spark, tmp_path, sizes):
    latest_releases = LatestReleases(spark, str(tmp_path))
    for load_index, size in enumerate(sizes):
        rows = [
            make_observation(f"S{n}", 2020, "Q01", float(load_index))
            for n in range(size)
        ]
        latest_releases.merge(f"load{load_index}", make_df(spark, "observations", rows))
    latest_df = latest_releases.table.read().select("series_id", "value")
    assert "Sort" not in plan_of(latest_df).rpartition("Exchange hashpartitioning")[2]
    assert_rows_equal(latest_df, [(f"S{n}", float(n < sizes[1])) for n in range(500)])


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (releases.revision_history, 1, 4),
        (quality.repeated_key_audit, 1, 3),
        (quality.audit_sample, 1, 1),
        (report_steps.join_back_max, 0, 0),
    ],
)
def test_observation_scan_and_shuffle_counts(
    spark, generated_dir, job, scans, shuffles
):
    plan = plan_of(job(spark, generated_dir))
    assert (plan.count("observations.parquet"), plan.count("Exchange hash")) == (
        scans,
        shuffles,
    )


@pytest.fixture
def mostly_single_dir(tmp_path):
    """Write observations with many unique keys and two duplicated keys."""
    rows = [make_observation(f"S{n}", 2020, "Q01", float(n)) for n in range(500)]
    rows += [make_observation("R", 2020, "Q01", value) for value in (-0.0, 0.0, 3.0)]
    rows += [make_observation(" R ", 2020, "Q01", 3.0, released="2021-02-05")]
    rows += [
        make_observation("M", 2020, "Q01", value) for value in (None, float("nan"))
    ]
    return write_tables(tmp_path, observations=rows)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_audit_shuffles_only_duplicate_keys(
    spark, mostly_single_dir, set_conf, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast)
    audit_df = quality.repeated_key_audit(spark, mostly_single_dir)
    assert count_shuffled_rows(
        audit_df, "series_id"
    ) == 3 + 4 + 3 and "Expand" not in plan_of(audit_df)
    expected = [
        ("R", 2020, "Q01", 4, 2, 2, 0.0, 3.0),
        ("M", 2020, "Q01", 2, 1, 0, None, None),
    ]
    assert_rows_equal(audit_df, expected)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_revision_history_shuffles_only_duplicate_keys(
    spark, mostly_single_dir, set_conf, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast)
    revisions_df = releases.revision_history(spark, mostly_single_dir)
    assert count_shuffled_rows(revisions_df, "series_id") == 7
    assert_rows_equal(
        revisions_df,
        [("R", 2020, "Q01", at("2021-02-05"), at("2021-01-05"), 1, 1.0, 3.0)],
    )


def test_population_join_does_not_shuffle_filtered_observations(
    spark, generated_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = population.first_quarter_population(spark, generated_dir)
    assert "StringContains(period,Q01)" in plan_of(
        joined_df
    ) and "statmirror-" not in plan_of(joined_df)
    assert count_shuffled_rows(joined_df, "series_id") == 0


def test_only_latest_pages_are_shuffled(spark, generated_dir, tmp_path):
    read_table(spark, generated_dir, "listing_pages").repartition(8).write.parquet(
        f"{tmp_path}/p"
    )
    latest_pages_df = listings.get_latest_pages(spark.read.parquet(f"{tmp_path}/p"))
    assert count_shuffled_rows(latest_pages_df, "html") == latest_pages_df.count()


def test_large_bodies_are_written_to_multiple_row_groups(spark, tmp_path):
    objects = [
        make_stored_object(f"pr/{n}", random.Random(n).randbytes(1 << 20))
        for n in range(24)
    ]
    Mirror.below(spark, str(tmp_path)).store.upsert(
        make_df(spark, "stored_objects", objects).coalesce(1)
    )
    (file,) = tmp_path.glob("store/*/part-*")
    assert pq.ParquetFile(file).num_row_groups >= 3
