"""Test that every tabular job matches its SQL definition on tables that include edge-case rows."""

import pytest

from tests.support.compare import assert_matches_sql
from wellspark.queries import (
    feeds,
    models,
    quality,
    report,
    steps,
    storage,
    totals,
    wells,
)
from wellspark.queries.definitions import read_sql_definition

JOBS_WITH_MATCHING_SQL_NAMES = (
    report.annual_well_report,
    report.annual_well_report_unfiltered,
    report.annual_well_report_custom,
    report.formation_rates,
    report.production_summary,
    report.clean_completions,
    steps.filings_of_report_years,
    steps.padded_key_parts,
    steps.keys_as_filed,
    steps.well_keys,
    steps.kept_filings,
    steps.distinct_filings,
    steps.filled_filings,
    steps.oil_equivalents,
    steps.daily_rates,
    steps.filing_gas_oil_ratios,
    steps.well_sums,
    steps.well_operators,
    steps.well_production_days,
    steps.well_gas_oil_ratios,
    steps.well_types,
    steps.producing_wells,
    steps.newest_completions,
    steps.summary_with_newest_completions,
    storage.well_directory,
    quality.missing_filings,
    quality.reissue_churn,
    quality.column_profile,
    quality.join_coverage,
    quality.co2_filter_audit,
    quality.collapsed_formation_losses,
    quality.daily_rate_discrepancy,
    quality.flared_gas_reclassification,
    quality.gas_balance,
    quality.production_spikes,
    totals.operator_year_totals,
    totals.county_type_rollup,
    totals.top_wells_by_county,
    totals.formation_year_totals,
    totals.facility_year_totals,
    totals.surface_well_summary,
    totals.production_grid,
    totals.vintage_type_curves,
    totals.rate_band_distribution,
    wells.well_production_history,
    wells.well_type_transitions,
    wells.idle_well_spells,
    wells.well_status_history,
    wells.completions_snapshot_diff,
    wells.summary_with_completions_as_of,
    wells.operator_directory,
    wells.operator_transfers,
    wells.operator_succession,
    wells.facility_identity,
    wells.operator_output_bridge,
    models.decline_curve_fit,
    models.well_survival_curve,
)
JOBS = {
    **{job.__name__: job for job in JOBS_WITH_MATCHING_SQL_NAMES},
    "requested_archives": feeds.scan_yearly_archives,
    "stored_production": storage.write_yearly_parquet,
    "current_production": storage.apply_reissues,
    "summary_changes": storage.merge_summary_changes,
    "version_totals": storage.publish_versioned,
    "restart_totals": storage.refresh_restart,
    "current_annual_well_report": storage.rebuild_reports_after_reissue,
    "quarantined_production": quality.validate_production,
    "quarantined_completions": quality.validate_completions,
    "repaired_completions": quality.repair_completions,
}


@pytest.mark.parametrize("definition", JOBS)
def test_job_matches_sql_definition(spark, odd_dir, definition):
    assert_matches_sql(
        JOBS[definition](spark, odd_dir), read_sql_definition(definition), odd_dir
    )


def test_csv_export_round_trip_matches_report(spark, odd_dir):
    assert_matches_sql(
        report.export_yearly_csv(spark, odd_dir),
        read_sql_definition("annual_well_report"),
        odd_dir,
    )
