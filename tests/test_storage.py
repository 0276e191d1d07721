"""Test reports, stored tables, plain files and the shared workspace folder."""

import csv
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmirror import cli
from statmirror.concurrency import run_concurrently
from statmirror.plans import series
from statmirror.sources import plain_files, reports, workspace
from statmirror.sources.files import Files
from statmirror.sources.mirror import ObjectStore
from statmirror.sources.stored_tables import KeyedTable, MergeTable
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df, make_stored_object

KEY_VALUE_SCHEMA = "k string, v bigint"


def inject_failure(df):
    return df.filter("raise_error(k) is null")


def read_files_recursively(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_publish_replaces_report_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    old_rows = [("a", 1)]
    new_rows = [("b", 2)]
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, output_dir, "r")
    reports.publish(make_df(spark, KEY_VALUE_SCHEMA, old_rows), output_dir, "r")
    files_before = read_files_recursively(tmp_path)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        reports.publish(
            inject_failure(make_df(spark, KEY_VALUE_SCHEMA, new_rows).checkpoint()),
            output_dir,
            "r",
        )
    assert_rows_equal(reports.read_report(spark, output_dir, "r"), old_rows)
    assert files_before.items() <= read_files_recursively(tmp_path).items()
    reports.publish(make_df(spark, KEY_VALUE_SCHEMA, new_rows), output_dir, "r")
    assert_rows_equal(reports.read_report(spark, output_dir, "r"), new_rows)


def test_republishing_leaves_one_version_readable_as_plain_parquet(spark, tmp_path):
    for value in (1, 2):
        reports.publish(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), str(tmp_path), "r"
        )
    assert pq.read_table(tmp_path / "r")["v"].to_pylist() == [2]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/r"), [("a", 2, 2)])


def test_externally_written_folder_is_never_removed(spark, tmp_path):
    make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]).write.parquet(
        f"{tmp_path}/r/version=00000001"
    )
    files_before = read_files_recursively(tmp_path)
    reports.publish(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), str(tmp_path), "r")
    assert_rows_equal(reports.read_report(spark, str(tmp_path), "r"), [("a", 2)])
    assert not Files(spark, str(tmp_path)).remove_if_own(str(tmp_path))
    assert files_before.items() <= read_files_recursively(tmp_path).items()


def test_reclaim_purges_deleted_objects_from_disk(spark, tmp_path):
    def read_bodies_from_disk():
        tables = map(pq.read_table, tmp_path.glob("v*/part-*"))
        return [row.get("body") for table in tables for row in table.to_pylist()]

    store = ObjectStore(spark, str(tmp_path))
    store.upsert(
        make_df(
            spark,
            "stored_objects",
            [make_stored_object("a", b"gone"), make_stored_object("b", b"kept")],
        )
    )
    store.delete(make_df(spark, "key string", [("a",)]))
    assert b"gone" in read_bodies_from_disk()
    assert store.reclaim() == [] and read_bodies_from_disk() == [b"kept"]
    assert_rows_equal(store.digests().select("file", "bytes"), [("b", 4)])


def test_compact_command_lists_versions_it_cannot_remove(
    spark, awkward_dir, tmp_path, capsys
):
    store = ObjectStore(spark, str(tmp_path))
    store.adopt(f"{awkward_dir}/stored_objects.parquet")
    before_df = store.read()
    cli.main(["compact", "--store", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/v00000001-_adopted\n"
    assert_rows_equal(store.read(), before_df.collect())


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
    scoped_file = scoped_df.inputFiles()[0]
    assert unscoped_df.count() == 3 and not Files(spark, scoped_file).exists(
        scoped_file
    )


def test_small_changes_are_compacted_without_rewriting_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], compact_after=3)
    table.upsert(spark.range(20_000).selectExpr("string(id) as k", "xxhash64(id) as v"))
    for key in range(3):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(f"{key}", 0), (f"{key + 1}", 0)])
        )
        table.delete(make_df(spark, "k string", [(f"{key}",)]))
    versions = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert "v00000001" in versions and len(versions) <= 3
    assert table.read().count() == 19_997
    assert_rows_equal(table.read().filter("v = 0"), [("3", 0)])


def test_commit_does_not_scan_previous_versions(spark, tmp_path, monkeypatch):
    for version in range(1, 3001):
        (tmp_path / f"v{version:08d}-load{version}").mkdir()
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.compact()
    exists_calls, original_exists = [], Files.exists
    with monkeypatch.context() as patch:
        patch.delattr(Files, "names")
        patch.setattr(
            Files,
            "exists",
            lambda *args: exists_calls.append(args) or original_exists(*args),
        )
        table.add("new", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert len(exists_calls) < 10
    MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).add(
        "by-another", make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)])
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_edge_case_strings_round_trip_in_every_format(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#x",
    ]
    rows = [(text, i) for i, text in enumerate(texts)]
    dfs_by_format = reports.publish_in_all_formats(
        make_df(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), "r", ["v"]
    )
    for df in dfs_by_format.values():
        assert_rows_equal(df, rows)


def test_lossy_format_raises_mismatch_error(spark, tmp_path):
    microsecond_df = spark.sql("select timestamp_ntz'2021-01-01 00:00:00.000001' as t")
    with pytest.raises(reports.ReportMismatchError, match="csv, json"):
        reports.publish_in_all_formats(microsecond_df, str(tmp_path), "r", ["t"])


def test_reports_are_sorted_across_part_files(spark, generated_dir, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series.best_year(spark, generated_dir, str(tmp_path))
    series.publish_yearly_sums(spark, generated_dir, str(tmp_path))
    part_files = sorted(tmp_path.glob("best_year/*/part-*"))
    best_year_keys = [
        row[:2]
        for part in part_files
        for row in spark.read.parquet(str(part)).collect()
    ]
    yearly_sum_keys = [
        (row["series_id"], int(row["year"]))
        for part in sorted(tmp_path.glob("yearly_sums_csv/*/part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert best_year_keys and best_year_keys == sorted(best_year_keys)
    assert yearly_sum_keys and yearly_sum_keys == sorted(yearly_sum_keys)


@pytest.mark.parametrize("compact_after", [2, 64])
def test_keyed_table_applies_commits_in_order(spark, tmp_path, compact_after):
    make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 1)]).write.parquet(
        f"{tmp_path}/base"
    )
    base_files = read_files_recursively(tmp_path / "base")
    table = KeyedTable(
        spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["k"], compact_after
    )
    assert_rows_equal(table.read(), [])

    table.adopt(f"{tmp_path}/base")
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("a", 3), ("d", 1)]))
    snapshot_df = table.read()
    table.delete(make_df(spark, "k string", zip(["b", "d", "unknown"])))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 4), ("d", 5)]))
    table.adopt(f"{tmp_path}/base")

    assert_rows_equal(snapshot_df, [("a", 2), ("a", 3), ("b", 1), ("c", 1), ("d", 1)])
    reopened = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["k"])
    assert_rows_equal(reopened.read(), [("a", 4), ("c", 1), ("d", 5)])


@pytest.mark.parametrize("compact_after", [2, 64])
def test_merge_table_loads_are_idempotent(spark, tmp_path, compact_after):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    table = MergeTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, sum_by_key, compact_after
    )
    for load_name in ("one", "two", "one", "three", "four", "two"):
        table.add(
            load_name,
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), (load_name, 1)]),
        )
    assert_rows_equal(
        table.read(), [("a", 8), ("one", 1), ("two", 1), ("three", 1), ("four", 1)]
    )
    assert_rows_equal(
        table.read(matching=make_df(spark, "k string", [("a",)])), [("a", 8)]
    )


def test_uncommitted_load_is_ignored(spark, tmp_path):
    make_df(spark, KEY_VALUE_SCHEMA, [("half", 1)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/v00000001-one")
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.add("one", make_df(spark, KEY_VALUE_SCHEMA, [("whole", 1)]))
    assert_rows_equal(table.read(), [("whole", 1)])


@pytest.mark.parametrize("name", ["../up", "", "_compacted"])
def test_invalid_load_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError):
        MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).add(
            name, make_df(spark, KEY_VALUE_SCHEMA, [])
        )


def test_plain_files_round_trip_and_reject_path_traversal(spark, tmp_path):
    valid_objects = {
        "a/": b"",
        "a/_x": b"",
        "a/.y": b"\xff",
        "a/b/": b"",
        "a/b/%20 z.gz": b"z",
        "e/": b"",
    }
    unsafe_keys = ["../out", "a/../../out", "/out", "a//x", ""]
    objects = [make_stored_object(*pair) for pair in valid_objects.items()] + [
        make_stored_object(key) for key in unsafe_keys
    ]
    root = f"{tmp_path}/tree"
    assert_rows_equal(plain_files.list_files(spark, root), [])

    errors_df = plain_files.write_files(make_df(spark, "stored_objects", objects), root)
    assert_rows_equal(
        errors_df.filter("error is not null").select("key"), zip(unsafe_keys)
    )
    assert_rows_equal(
        plain_files.read_files(spark, root).select("key", "body"), valid_objects.items()
    )
    assert len(read_files_recursively(tmp_path)) == 3
    with pytest.raises(FileExistsError):
        plain_files.write_files(make_df(spark, "stored_objects", objects), root)


def test_intermediate_tables_are_written_to_configured_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_shared_folder_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
