"""Test that large inputs are split across tasks, even when Spark's defaults would use only one."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from statmirror.operators.observations import compute_observation_means
from statmirror.operators.releases import LatestReleases
from statmirror.sources.tables import read_table, table_path
from statmirror.sources.task_sizes import bounded_tasks
from statmirror.streaming.reporting import BestYearStream, ReleaseVolumeStream
from tests.support.compare import assert_rows_equal

NUM_ROWS = 30_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Write a single 30 MB file, using long synthetic series IDs to keep the row count low."""
    data_dir = str(tmp_path_factory.mktemp("bulky"))
    hash_exprs = ", ".join(f"sha2(concat(id, '-{n}'), 512)" for n in range(8))
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        f"concat({hash_exprs}) as series_id",
        "2020L as year",
        "'Q01' as period",
        "double(id) as value",
        "string(null) as footnote_codes",
        "timestamp_ntz'2021-01-05' as released_at",
        "timestamp_ntz'2021-01-05' as loaded_at",
    )
    df.write.option("parquet.block.size", 1 << 20).parquet(
        table_path(data_dir, "observations")
    )
    return data_dir


@pytest.fixture(autouse=True)
def no_spare_cores(set_conf):
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")


def measure_max_backfill_task_rows(job, data_dir):
    """Run a backfill and return the maximum number of rows read by a single task in any batch."""
    partition_sizes, apply_batch = [], job.apply_batch

    def measure_and_apply(batch_df, batch_name):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )
        apply_batch(batch_df, batch_name)

    job.apply_batch = measure_and_apply
    job.backfill(data_dir, 1)
    return max(partition_sizes)


def test_large_best_year_batch_is_read_by_multiple_tasks(spark, bulky_dir, tmp_path):
    job = BestYearStream(spark, str(tmp_path))
    assert measure_max_backfill_task_rows(job, bulky_dir) < NUM_ROWS / 2
    assert job.result().agg(count("*"), F.sum("value")).first() == (
        NUM_ROWS,
        sum(range(NUM_ROWS)),
    )


def test_shuffle_partitions_scale_with_input_size(spark, bulky_dir, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    df = read_table(spark, bulky_dir, "observations").distinct()
    with bounded_tasks(df):
        assert df.rdd.getNumPartitions() > 1


def test_bounded_tasks_keeps_lower_limits_and_restores_config_on_failure(
    spark, bulky_dir, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf(MAX_PARTITION_BYTES_KEY, "1MB")
    set_conf(ADVISORY_PARTITION_SIZE_KEY, "1g")
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), bounded_tasks(
        read_table(spark, bulky_dir, "observations")
    ):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        ) == ("1MB", str(16 << 20))
        raise OSError
    assert spark.conf.getAll == original_conf


def test_large_release_day_is_read_and_written_by_multiple_tasks(
    spark, bulky_dir, tmp_path
):
    job = ReleaseVolumeStream(spark, str(tmp_path))
    assert measure_max_backfill_task_rows(job, bulky_dir) < NUM_ROWS / 2
    assert (
        max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("seen/*/*/part-*")
        )
        < NUM_ROWS
    )
    assert_rows_equal(job.result(), [(date(2021, 1, 5), NUM_ROWS, NUM_ROWS, 0)])


@pytest.fixture
def marked_rows(spark, bulky_dir):
    """Return observations with `value` set to each row's input partition ID."""
    df = read_table(spark, bulky_dir, "observations")
    return df.withColumn("value", spark_partition_id().cast("double"))


def test_means_of_many_observations_are_computed_by_multiple_tasks(marked_rows):
    partition_sizes = [
        size
        for _, size in compute_observation_means(marked_rows)
        .groupBy("value")
        .sum("n")
        .collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 2


def test_large_release_load_is_merged_by_multiple_tasks(spark, marked_rows, tmp_path):
    latest_releases = LatestReleases(spark, str(tmp_path))
    latest_releases.merge("all", marked_rows)
    partition_sizes = [
        size
        for _, size in latest_releases.table.read().groupBy("value").count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 2
