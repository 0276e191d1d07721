"""End-to-end pipeline tests against recorded responses and a site on the local filesystem."""

import pytest

from statmirror import cli
from statmirror.defaults import CURRENT_SUFFIX, HEADLINE_SERIES
from statmirror.plans import full_run
from statmirror.plans.population_sql import POPULATION_STATS
from statmirror.plans.shared_sql import POPULATION
from statmirror.sources.data_files import ParsedLines
from statmirror.sources.http import HttpClient
from statmirror.sources.mirror import ObjectStore
from statmirror.sources.reports import read_report
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.model import MirrorModel, find_best_years, parse_observation_values
from tests.support.rows import (
    make_data_file,
    entry,
    make_api_body,
    make_listing_page,
    read_rows,
)


def compute_expected_reports(data_dir):
    model = MirrorModel(data_dir)
    model.sync()
    values = parse_observation_values(
        *(b for f, b in model.objects.items() if f.endswith(CURRENT_SUFFIX))
    )
    rows = [("best_year", *row, None) for row in find_best_years(values)]

    _, population_rows = run_sql(
        f"WITH {POPULATION} SELECT * FROM nation_figures", data_dir
    )
    estimates = {
        r["year"]: r["estimate"] for r in read_rows(data_dir, "population_estimates")
    }
    q1_by_year = {
        y: max(v)
        for (s, y, p), v in values.items()
        if (s, p) == (HEADLINE_SERIES, "Q01")
    }
    peak_year = max(sorted(q1_by_year), key=q1_by_year.get)
    population = (estimates | dict(population_rows)).get(peak_year)
    rows.append(
        (
            "series_peak",
            HEADLINE_SERIES,
            peak_year,
            float(q1_by_year[peak_year]),
            population,
        )
    )

    for endpoint, _, mean, stddev in run_sql(POPULATION_STATS, data_dir)[1]:
        rows.append(("population_mean", endpoint, None, mean, None))
        rows.append(("population_stddev", endpoint, None, stddev, None))
    return rows


def test_recorded_run_reports_on_synced_store(spark, generated_dir):
    assert_rows_equal(
        full_run.sync_and_report(spark, generated_dir),
        compute_expected_reports(generated_dir),
    )


def test_rerun_is_idempotent(spark, awkward_dir, tmp_path):
    store_snapshots = []
    for _ in range(2):
        reports_df = full_run.sync_and_report(spark, awkward_dir, str(tmp_path))
        assert_rows_equal(reports_df, compute_expected_reports(awkward_dir))
        store_snapshots.append(
            sorted(ObjectStore(spark, f"{tmp_path}/store").read().collect())
        )
    assert store_snapshots[0] == store_snapshots[1]
    quarantined_df = ParsedLines(
        read_report(spark, str(tmp_path), "current_rows")
    ).quarantined
    assert_rows_equal(quarantined_df, [("pr/pr.data.0.Current", "S1\t1\t2\t3\t4\t5")])
    failed_df = read_report(spark, str(tmp_path), "receipts").filter(
        "not ok and status = 206"
    )
    assert_rows_equal(failed_df.select("file"), [("pr/partial",)])


def publish_site(site_dir, files):
    (site_dir / "pr").mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (site_dir / "pr" / name).write_bytes(body)
    entries = [entry(f"pr/{name}", len(body)) for name, body in files.items()]
    (site_dir / "pr" / "index.html").write_text(
        make_listing_page(1, "pr", *entries)[-1]
    )


def test_live_run_adds_updates_and_deletes_files(spark, tmp_path, capsys):
    site_dir = tmp_path / "site"
    output_dir = str(tmp_path / "out")
    initial_body = make_data_file(f"{HEADLINE_SERIES}\t2018\tQ01\t0.5\t")
    updated_body = make_data_file(
        f"{HEADLINE_SERIES}\t2018\tQ01\t0.5\t", f"{HEADLINE_SERIES}\t2019\tQ01\t2\t"
    )
    api_body = make_api_body(
        (2020, 190), (2019, 160), *((2018 - i, 150 - 10 * i) for i in range(6))
    )
    argv = [
        "run",
        f"--base-url={site_dir.as_uri()}/",
        f"--api-url={site_dir.as_uri()}/people.json",
        f"--store={tmp_path}/store",
        f"--manifest={tmp_path}/manifest",
        f"--output={output_dir}",
    ]

    publish_site(site_dir, {"pr.data.0.Current": initial_body, "pr.withdrawn": b"w"})
    (site_dir / "people.json").write_text(api_body)
    cli.main(argv)
    publish_site(site_dir, {"pr.data.0.Current": updated_body, "new notes.txt": b""})
    cli.main(argv)

    assert_rows_equal(
        ObjectStore(spark, f"{tmp_path}/store").read("key", "body"),
        [
            ("pr/pr.data.0.Current", updated_body),
            ("pr/new notes.txt", b""),
            ("api/api_data.json", api_body.encode()),
        ],
    )
    assert_rows_equal(
        read_report(spark, output_dir, "series_peak"),
        [(HEADLINE_SERIES, 2019, "Q01", 2.0, 160)],
    )
    assert_rows_equal(
        read_report(spark, output_dir, "population_stats"),
        [("api_data", 6, 125.0, 350**0.5)],
    )
    assert HEADLINE_SERIES in capsys.readouterr().out


def test_run_without_listings_raises_and_writes_nothing(spark, tmp_path):
    settings = full_run.RunSettings(
        store_root=f"{tmp_path}/store",
        manifest_root=f"{tmp_path}/manifest",
        output_dir=f"{tmp_path}/out",
        base_url=f"{tmp_path.as_uri()}/absent/",
        api_url=f"{tmp_path.as_uri()}/absent.json",
        client=HttpClient(attempts=1),
    )
    with pytest.raises(full_run.NoListingError):
        full_run.run(spark, settings)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "mistake",
    [{"base_url": "https://site.example"}, {"api_url": None}, {"manifest_root": "s/"}],
)
def test_rejects_invalid_settings(mistake):
    valid_settings = {
        "store_root": "s",
        "manifest_root": "m",
        "output_dir": "o",
        "api_url": "a",
    }
    with pytest.raises(ValueError):
        full_run.RunSettings(**valid_settings | mistake)


def test_report_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(["report", f"--store={tmp_path}/typo", f"--output={tmp_path}/out"])


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "best_year " in capsys.readouterr().out
    for name in ("row_count_audit", "series_peak"):
        cli.main(["job", name, awkward_dir, f"--output={tmp_path}"])
        assert read_report(spark, str(tmp_path), name).count() == 1


def test_cli_import_export_round_trip(spark, tmp_path):
    publish_site(tmp_path / "in", {"_hidden": b"\xff", "empty": b""})
    cli.main(["import", f"--store={tmp_path}/store", f"{tmp_path}/in"])
    cli.main(["export", f"--store={tmp_path}/store", f"{tmp_path}/out"])
    original, exported = (
        {file.name: file.read_bytes() for file in (tmp_path / subdir / "pr").iterdir()}
        for subdir in ("in", "out")
    )
    assert exported == original
