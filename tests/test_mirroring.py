"""Check the download jobs against a per-file reference model, including their rerun behaviour."""

from collections import defaultdict

import pytest

from statmirror.operators import sync
from statmirror.operators.listings import get_pages_to_sync
from statmirror.plans import audits, mirroring, sync_steps
from statmirror.sources.mirror import Mirror
from statmirror.sources.publisher import RecordedPublisher
from statmirror.sources.reports import read_report
from tests.support.compare import assert_rows_equal
from tests.support.model import (
    MirrorModel,
    decode_response_body,
    get_size_and_digest,
    get_parent_dir,
    parse_listing_files,
)
from tests.support.rows import make_api_body, make_df, read_rows, make_api_response

COPY_ACTIONS = ("add", "repair", "update")


def test_sync_plan_covers_all_listing_store_and_manifest_combinations(
    spark, awkward_dir
):
    actions = {
        row.file: row.action
        for row in mirroring.sync_plan(spark, awkward_dir).collect()
    }
    expected = {
        "add": ["pr/new", "pr/lost", "pr/SAME"],
        "repair": ["pr/untracked"],
        "update": ["pr/size", "pr/date", "pr/time", "pr/padded", "pr/incomplete"],
        "keep": ["pr/same", "pr/empty", "pr/_x"],
        "delete": ["pr/gone", "pr/.lock"],
        None: [
            "pr/",
            "pr/stale",
            "prices/x",
            "pr/../x",
            "ab/stray",
            "ab/x",
            "pr/sub/deeper/y",
        ],
    }
    for action, files in expected.items():
        assert {file: actions.get(file) for file in files} == dict.fromkeys(
            files, action
        )


def test_sync_matches_model_and_rerun_only_retries_failures(spark, data_dir, tmp_path):
    model = MirrorModel(data_dir)
    for _ in range(2):
        results = model.sync()
        assert_rows_equal(
            mirroring.mirror_sync(spark, data_dir, str(tmp_path)),
            [
                (f, *result, *get_size_and_digest(model.objects.get(f)))
                for f, result in results.items()
            ],
        )
    assert all(action == "keep" or not ok for action, _, ok in results.values())
    assert_rows_equal(
        sync.get_mirror_state(Mirror.below(spark, str(tmp_path))), model.state()
    )


def test_sync_skips_unchanged_files_and_preserves_directory_markers(
    spark, awkward_dir, tmp_path
):
    requested_files = []

    class SpyPublisher(RecordedPublisher):
        def answer(self, requests_df):
            requested_files.extend(row.file for row in requests_df.collect())
            return super().answer(requests_df)

    publisher = SpyPublisher(spark, awkward_dir)
    mirror = Mirror.below(spark, str(tmp_path)).adopt(awkward_dir)
    sync.sync(mirror, get_pages_to_sync(publisher.pages()), publisher)

    results = MirrorModel(awkward_dir).sync()
    assert sorted(requested_files) == sorted(
        f for f, result in results.items() if result[0] in COPY_ACTIONS
    )
    assert_rows_equal(
        mirror.store.read("key").filter("key like '%/'"),
        [("pr/",), ("pr/sub/deeper/",)],
    )


def test_restarted_sync_matches_uninterrupted_run(spark, data_dir):
    model = MirrorModel(data_dir)
    model.sync()
    assert_rows_equal(mirroring.mirror_sync_restart(spark, data_dir), model.state())


def test_failed_commit_preserves_previous_manifest_and_rerun_recovers(
    spark, awkward_dir, tmp_path, monkeypatch
):
    publisher = RecordedPublisher(spark, awkward_dir)
    pages_df = get_pages_to_sync(publisher.pages())
    failing_mirror = Mirror.below(spark, str(tmp_path)).adopt(awkward_dir)
    original_commit = failing_mirror.manifest.commit
    monkeypatch.setattr(
        failing_mirror.manifest,
        "commit",
        lambda df: original_commit(df.filter("raise_error(file) is null")),
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        sync.sync(failing_mirror, pages_df, publisher)

    model = MirrorModel(awkward_dir)
    restarted_mirror = Mirror.below(spark, str(tmp_path))
    assert_rows_equal(
        restarted_mirror.manifest.read(),
        [(*key, *row) for key, row in model.manifest.items()],
    )
    sync.sync(restarted_mirror, pages_df, publisher)
    model.sync()
    assert_rows_equal(sync.get_mirror_state(restarted_mirror), model.state())


def test_initial_load_matches_model(spark, data_dir, tmp_path):
    model = MirrorModel(data_dir, empty=True)
    model.sync()
    expected = []
    for page in model.newest:
        listed_files = parse_listing_files(page)
        sizes = [
            len(model.objects[file]) for file in listed_files if file in model.objects
        ]
        outcome = (
            "failed" if page["status"] != 200 else "loaded" if listed_files else "empty"
        )
        failed_count = len(listed_files) - len(sizes)
        expected.append(
            (
                page["dir"],
                outcome,
                len(listed_files),
                len(sizes),
                failed_count,
                sum(sizes),
            )
        )
    assert_rows_equal(
        mirroring.mirror_first_load(spark, data_dir, str(tmp_path)), expected
    )

    mirror = Mirror.below(spark, str(tmp_path))
    directory_markers = [(f"{row[0]}/",) for row in expected if row[1] == "loaded"]
    assert_rows_equal(sync.get_mirror_state(mirror), model.state())
    assert_rows_equal(
        mirror.store.read("key").filter("key like '%/'"), directory_markers
    )
    assert_rows_equal(
        read_report(spark, str(tmp_path), "uploaded_files"), zip(model.objects)
    )


def test_sync_summary_matches_model(spark, data_dir):
    model = MirrorModel(data_dir)
    initial_objects = dict(model.objects)
    files_by_action = defaultdict(list)
    for file, (action, _, ok) in model.sync().items():
        bodies = model.objects if action in COPY_ACTIONS else initial_objects
        files_by_action[action].append(
            (get_parent_dir(file), not ok, len(bodies[file]) if ok else 0)
        )
    expected = []
    for action, files in files_by_action.items():
        dirs, failures, sizes = zip(*files)
        expected.append((action, len(files), len(set(dirs)), sum(failures), sum(sizes)))
    assert_rows_equal(mirroring.sync_summary(spark, data_dir), expected)


def test_copy_objects_matches_model(spark, awkward_dir):
    model = MirrorModel(awkward_dir)
    expected = [
        (
            get_parent_dir(file),
            file,
            action,
            status,
            ok,
            len(model.objects[file]) if ok else None,
        )
        for file, (action, status, ok) in model.sync().items()
        if action in COPY_ACTIONS
    ]
    assert_rows_equal(sync_steps.copy_objects(spark, awkward_dir), expected)


def test_manifest_upsert_is_idempotent(spark, data_dir, tmp_path):
    model = MirrorModel(data_dir)
    initial_manifest = dict(model.manifest)
    model.objects.clear()
    model.sync()

    def classify_change(key, row):
        if key not in initial_manifest:
            return "inserted"
        return "unchanged" if initial_manifest[key] == row else "replaced"

    first_run_df = mirroring.upsert_manifest(spark, data_dir, str(tmp_path))
    second_run_df = mirroring.upsert_manifest(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        first_run_df,
        [
            (*key, *row, classify_change(key, row))
            for key, row in model.manifest.items()
        ],
    )
    assert_rows_equal(
        second_run_df,
        [(*key, *row, "unchanged") for key, row in model.manifest.items()],
    )


def test_fetch_urls_partitions_downloads_by_outcome(spark, data_dir, tmp_path):
    expected, expected_downloads = [], []
    for response in read_rows(data_dir, "origin_files"):
        url = response["url"]
        status = response["status"]
        content = decode_response_body(response)
        failure_reason = {None: "no_answer", 200: "bad_body"}.get(status, "refused")
        expected.append(
            (
                url,
                status,
                failure_reason if content is None else "ok",
                *get_size_and_digest(content),
            )
        )
        if content is not None:
            expected_downloads.append((url, content))
    assert_rows_equal(mirroring.fetch_urls(spark, data_dir, str(tmp_path)), expected)
    successful_df = spark.read.parquet(f"{tmp_path}/downloads/*/outcome=ok")
    assert_rows_equal(successful_df.select("url", "content"), expected_downloads)


def test_detects_silent_content_changes(spark, data_dir):
    model = MirrorModel(data_dir)
    expected = []
    for file, (action, _, _) in model.sync().items():
        _, content = model.download(file)
        if action == "keep" and content not in (None, model.objects[file]):
            sizes, digests = zip(
                get_size_and_digest(model.objects[file]), get_size_and_digest(content)
            )
            expected.append((file, *sizes, *digests))
    assert_rows_equal(audits.silent_content_changes(spark, data_dir), expected)


def test_failed_api_call_preserves_previous_snapshot(spark, tmp_path):
    store = Mirror.below(spark, str(tmp_path)).store
    old_body = make_api_body((2020, 1))
    new_body = make_api_body((2020, 2))
    first_batch = [
        make_api_response(1, "a", old_body),
        make_api_response(2, "b", old_body),
    ]
    second_batch = [
        make_api_response(3, "a", "busy", "2022-02-01", 503),
        make_api_response(4, "b", new_body, "2022-02-01"),
    ]
    for responses in (first_batch, second_batch):
        results_df = sync.store_snapshots(
            store, make_df(spark, "api_responses", responses)
        )
    outcomes_df = results_df.select("endpoint", "last_status", "fresh")
    assert_rows_equal(outcomes_df, [("a", 503, False), ("b", 200, True)])
    assert_rows_equal(
        sync.read_stored_snapshots(store.read()), [("a", old_body), ("b", new_body)]
    )
