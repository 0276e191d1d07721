"""Check every SQL-expressible job against DuckDB, on generated and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from statmirror.plans import (
    audits,
    audits_sql,
    full_run,
    full_run_sql,
    ingest,
    ingest_sql,
    listings,
    listings_sql,
    mirroring,
    mirroring_sql,
    models,
    models_sql,
    population,
    population_sql,
    quality,
    quality_sql,
    releases,
    releases_sql,
    report_steps,
    report_steps_sql,
    series,
    series_sql,
    sync_steps,
    sync_steps_sql,
)
from statmirror.streaming import jobs as streams
from statmirror.streaming import jobs_sql as streams_sql
from tests.support.compare import assert_matches_sql

JOBS = [
    (full_run.reports_from_mirror, full_run_sql.REPORTS_FROM_MIRROR),
    (mirroring.snapshot_api, mirroring_sql.SNAPSHOT_API),
    (mirroring.sync_plan, mirroring_sql.SYNC_PLAN),
    (mirroring.export_mirror, mirroring_sql.EXPORT_MIRROR),
    (audits.store_inventory, audits_sql.STORE_INVENTORY),
    (audits.compare_key_sets, audits_sql.COMPARE_KEY_SETS),
    (audits.find_changed_files, audits_sql.FIND_CHANGED_FILES),
    (audits.mirror_integrity_audit, audits_sql.MIRROR_INTEGRITY_AUDIT),
    (audits.mirror_freshness, audits_sql.MIRROR_FRESHNESS),
    (listings.parse_listing, listings_sql.PARSE_LISTING),
    (listings.rejected_links, listings_sql.REJECTED_LINKS),
    (listings.file_history, listings_sql.FILE_HISTORY),
    (listings.stale_parent_dates, listings_sql.STALE_PARENT_DATES),
    (listings.crawl_directory_tree, listings_sql.CRAWL_DIRECTORY_TREE),
    (ingest.ingest_observations, ingest_sql.INGEST_OBSERVATIONS),
    (ingest.ingest_population, ingest_sql.INGEST_POPULATION),
    (ingest.read_objects_text, ingest_sql.READ_OBJECTS_TEXT),
    (ingest.read_code_lists, ingest_sql.READ_CODE_LISTS),
    (ingest.build_full_history, ingest_sql.FULL_HISTORY),
    (population.census_cross_check, population_sql.CENSUS_CROSS_CHECK),
    (series.best_year, series_sql.BEST_YEAR),
    (series.best_year_lookup, series_sql.BEST_YEAR_LOOKUP),
    (series.yearly_sum, series_sql.YEARLY_SUMS),
    (series.publish_yearly_sums, series_sql.YEARLY_SUMS),
    (series.top_series_per_year, series_sql.TOP_SERIES_PER_YEAR),
    (series.series_growth, series_sql.SERIES_GROWTH),
    (series.series_peak, series_sql.SERIES_PEAK),
    (series.series_argmax, series_sql.SERIES_ARGMAX),
    (series.clean_observations, series_sql.CLEAN_OBSERVATIONS),
    (series.row_count_audit, series_sql.ROW_COUNT_AUDIT),
    (series.period_means, series_sql.PERIOD_MEANS),
    (series.footnoted_observations, series_sql.FOOTNOTED_OBSERVATIONS),
    (series.filter_observations, series_sql.FILTER_OBSERVATIONS),
    (series.rank_observations, series_sql.RANK_OBSERVATIONS),
    (population.population_stats, population_sql.POPULATION_STATS),
    (population.population_stats_by_year, population_sql.POPULATION_STATS_BY_YEAR),
    (population.validate_api_responses, population_sql.VALIDATE_API_RESPONSES),
    (population.population_revisions, population_sql.POPULATION_REVISIONS),
    (population.series_population_report, population_sql.SERIES_POPULATION_REPORT),
    (population.first_quarter_population, population_sql.FIRST_QUARTER_POPULATION),
    (population.best_year_population, population_sql.BEST_YEAR_POPULATION),
    (population.all_series_peaks, population_sql.ALL_SERIES_PEAKS),
    (population.population_correlation, population_sql.POPULATION_CORRELATION),
    (population.population_as_released, population_sql.POPULATION_AS_RELEASED),
    (releases.refresh_best_year, releases_sql.REFRESH_BEST_YEAR),
    (releases.merge_releases, releases_sql.MERGE_RELEASES),
    (releases.revision_history, releases_sql.REVISION_HISTORY),
    (releases.current_vs_history, releases_sql.CURRENT_VS_HISTORY),
    (quality.data_file_quality, quality_sql.DATA_FILE_QUALITY),
    (quality.repeated_key_audit, quality_sql.REPEATED_KEY_AUDIT),
    (quality.annual_row_check, quality_sql.ANNUAL_ROW_CHECK),
    (quality.series_gaps, quality_sql.SERIES_GAPS),
    (models.population_trend, models_sql.POPULATION_TREND),
    (streams.stream_listing_changes, streams_sql.LISTING_CHANGES),
    (streams.stream_fetch_outages, streams_sql.FETCH_OUTAGES),
    (streams.stream_ingest_files, streams_sql.LATEST_FILE_FIGURES),
    (streams.stream_best_year, series_sql.BEST_YEAR),
    (streams.stream_population_stats, streams_sql.SNAPSHOT_STATISTICS),
    (streams.stream_release_volume, streams_sql.RELEASE_VOLUME),
    (sync_steps.split_by_status, sync_steps_sql.ACCEPTED_FETCHES),
    (sync_steps.split_fragments, sync_steps_sql.PAGE_FRAGMENTS),
    (sync_steps.text_between, sync_steps_sql.LINK_ADDRESSES),
    (sync_steps.text_after_marker, sync_steps_sql.LINK_PATHS),
    (sync_steps.align_listing_metadata, sync_steps_sql.LINK_DETAILS),
    (sync_steps.tokenize_metadata, sync_steps_sql.LISTED_DETAILS),
    (sync_steps.build_url_and_key, sync_steps_sql.URLS_AND_KEYS),
    (sync_steps.list_objects, sync_steps_sql.ALL_OBJECTS),
    (sync_steps.filter_prefix, sync_steps_sql.SYNCED_OBJECTS),
    (sync_steps.find_new_files, sync_steps_sql.NEW_FILES),
    (sync_steps.find_existing_files, sync_steps_sql.EXISTING_FILES),
    (sync_steps.find_orphans, sync_steps_sql.ORPHANS),
    (sync_steps.lookup_manifest, sync_steps_sql.LISTED_WITH_MANIFEST),
    (sync_steps.delete_objects, sync_steps_sql.ORPHAN_KEYS),
    (report_steps.read_observations, report_steps_sql.CURRENT_ROWS),
    (report_steps.parse_values, report_steps_sql.PARSED_NUMBERS),
    (report_steps.parse_json, report_steps_sql.PARSED_BODIES),
    (report_steps.read_json_records, report_steps_sql.SNAPSHOT_RECORDS),
    (report_steps.filter_year_range, report_steps_sql.RECORDS_SINCE_2013),
    (report_steps.slice_by_position, report_steps_sql.REPORT_RECORDS),
    (report_steps.select_columns, report_steps_sql.RENAMED_RECORDS),
    (report_steps.column_mean, report_steps_sql.OVERALL_MEAN),
    (report_steps.column_stddev, report_steps_sql.OVERALL_STDDEV),
    (report_steps.trim_all_strings, report_steps_sql.TRIMMED_OBSERVATIONS),
    (report_steps.exclude_period, report_steps_sql.CURRENT_QUARTERS),
    (report_steps.drop_columns, report_steps_sql.QUARTERS_WITHOUT_FOOTNOTES),
    (report_steps.filter_series_period, report_steps_sql.HEADLINE_FIRST_QUARTERS),
    (report_steps.filter_equals, report_steps_sql.RECORDS_OF_2020),
    (report_steps.filter_not_null, report_steps_sql.FOOTNOTED_CURRENT_ROWS),
    (report_steps.filter_compound, report_steps_sql.SEARCHED_CURRENT_ROWS),
    (report_steps.group_mean, report_steps_sql.QUARTER_MEANS),
    (report_steps.group_sum, report_steps_sql.QUARTER_TOTALS),
    (report_steps.sort_by_keys, series_sql.YEARLY_SUMS),
    (report_steps.group_max, report_steps_sql.LARGEST_SUMS),
    (report_steps.join_back_max, report_steps_sql.BEST_SUMS),
    (report_steps.top_per_group, report_steps_sql.BEST_SUMS),
    (report_steps.sort_descending, report_steps_sql.QUARTERS_BY_VALUE),
    (report_steps.top_n, report_steps_sql.HIGHEST_QUARTERS),
    (report_steps.argmax_row, report_steps_sql.HIGHEST_CURRENT_QUARTER),
    (report_steps.attach_population, report_steps_sql.SUMS_WITH_POPULATION),
    (report_steps.fill_population_estimates, report_steps_sql.SUMS_WITH_ESTIMATES),
    (report_steps.write_report, series_sql.BEST_YEAR),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, generated_dir, awkward_dir):
    """Run the selected comparisons concurrently, as one small job leaves most cores idle."""
    data_dirs = {"generated": generated_dir, "awkward": awkward_dir}

    def run_comparison(tables, job, sql):
        assert_matches_sql(job(spark, data_dirs[tables]), sql, data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(request, comparisons, tables, job, sql):
    comparisons[request.node.name].result()
