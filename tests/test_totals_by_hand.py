"""Tests for the aggregation jobs and stored totals, using small inputs with hand-calculated expected results."""

from datetime import date
from math import inf, nan

from tests.support.builders import make_completion, make_filing
from tests.support.compare import assert_table
from wellspark.queries import report, storage, totals

VOLUMES = "oil_prod double, gas_prod double, water_prod double"
HEADER = (
    "API_num,gas_btu_sales,gas_sales,gas_shrinkage,gas_used_on_lease,flared_vented,oil_adjustment,oil_gravity,"
    "oil_sales,gas_prod,oil_prod,water_prod,boe_prod,BOEd,name,operator_num,Prod_days,GOR,well_type,facility_name,"
    "facility_num,well_name,API_num_right,well_bore_status,county,lat,long,first_prod_date,gas_type"
)


def test_operator_year_totals(run_job):
    rows = [
        make_filing(1, oil_prod=3.0, water_prod=7.0),
        make_filing(api_seq_num=None, oil_prod=1.0),
        make_filing(1, operator_num=20, gas_prod=24.0, flared_vented=6.0),
        make_filing(2, operator_num=None, oil_prod=2.0, flared_vented=1.0),
        make_filing(1, 2022, oil_prod=-1.0),
    ]
    assert_table(
        run_job(totals.operator_year_totals, rows),
        f"report_year int, operator_num bigint, wells bigint, {VOLUMES}, flared_vented double, boe_prod double, "
        "flare_share double, boe_share double, boe_rank int",
        (2023, 10, 1, 4.0, 0.0, 7.0, 0.0, 4.0, None, 0.4, 1),
        (2023, 20, 1, 0.0, 24.0, 0.0, 6.0, 4.0, 0.25, 0.4, 1),
        (2023, None, 1, 2.0, 0.0, 0.0, 1.0, 2.0, None, 0.2, 3),
        (2022, 10, 1, -1.0, 0.0, 0.0, 0.0, -1.0, None, None, 1),
    )


def test_county_type_rollup(run_job):
    filings = [
        make_filing(1, oil_prod=1.0),
        make_filing(2, gas_prod=6.0),
        make_filing(3, oil_prod=2.0),
        make_filing(api_seq_num=None, oil_prod=4.0),
    ]
    counties = [
        (1, 2020, "Mesa"),
        (1, 2024, " weld"),
        (2, 2015, "WELD"),
        (2, 2015, "YUMA"),
        (3, 2023, " "),
    ]
    completions = [
        make_completion(well, year, county=name) for well, year, name in counties
    ]
    assert_table(
        run_job(totals.county_type_rollup, filings, completions),
        f"report_year int, county string, well_type string, wells bigint, {VOLUMES}, flared_vented double, "
        "boe_prod double",
        (2023, "WELD", "Heavy Oil", 1, 1.0, 0.0, 0.0, 0.0, 1.0),
        (2023, "WELD", "Coal Bed Methane", 1, 0.0, 6.0, 0.0, 0.0, 1.0),
        (2023, "UNKNOWN", "Heavy Oil", 2, 6.0, 0.0, 0.0, 0.0, 6.0),
        (2023, "WELD", None, 2, 1.0, 6.0, 0.0, 0.0, 2.0),
        (2023, "UNKNOWN", None, 2, 6.0, 0.0, 0.0, 0.0, 6.0),
        (2023, None, "Heavy Oil", 3, 7.0, 0.0, 0.0, 0.0, 7.0),
        (2023, None, "Coal Bed Methane", 1, 0.0, 6.0, 0.0, 0.0, 1.0),
        (2023, None, None, 4, 7.0, 6.0, 0.0, 0.0, 8.0),
    )


def test_formation_year_totals(run_job):
    common_fields = {"oil_prod": 5.0, "oil_sales": 1.0, "oil_gravity": 30.0}
    rows = [
        *(
            make_filing(1, formation_code=code, **common_fields)
            for code in ("A", " a", None)
        ),
        make_filing(
            2,
            formation_code="A",
            oil_sales=3.0,
            oil_gravity=50.0,
            gas_sales=2.0,
            gas_btu_sales=900.0,
        ),
        make_filing(
            api_seq_num=None,
            formation_code="A",
            oil_sales=9.0,
            oil_gravity=0.0,
            water_prod=1.0,
        ),
    ]
    assert_table(
        run_job(totals.formation_year_totals, rows),
        f"report_year int, formation string, wells bigint, {VOLUMES}, mean_gravity double, mean_btu double",
        (2023, "A", 2, 5.0, 0.0, 1.0, 45.0, 900.0),
        (2023, None, 1, 5.0, 0.0, 0.0, 30.0, None),
    )


def test_facility_year_totals(run_job):
    filings = [
        make_filing(1, oil_prod=3.0),
        make_filing(2, gas_prod=300.0),
        make_filing(3),
        make_filing(4),
        make_filing(5, gas_prod=6.0),
        make_filing(6),
    ]
    completions = [
        make_completion(well, facility_num=number)
        for well, number in enumerate(("7", "7", "7", "07", None), start=1)
    ]
    assert_table(
        run_job(totals.facility_year_totals, filings, completions),
        f"report_year int, facility_num string, wells bigint, active_wells bigint, {VOLUMES}, flared_vented double, "
        "boe_prod double, gor double, facility_type string",
        (2023, "7", 3, 2, 3.0, 300.0, 0.0, 0.0, 53.0, 100.0, "Light Oil"),
        (2023, "07", 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, nan, "Inactive"),
        (2023, None, 2, 1, 0.0, 6.0, 0.0, 0.0, 1.0, inf, "Coal Bed Methane"),
    )


def test_surface_well_summary(run_job):
    rows = [
        make_filing(1, sidetrack_num=sidetrack, oil_prod=10.0, gas_prod=3.0)
        for sidetrack in ("0", "00", "1", None)
    ]
    assert_table(
        run_job(
            totals.surface_well_summary,
            [*rows, make_filing(1, prod_days=40), make_filing(2, prod_days=None)],
        ),
        f"report_year int, surface_api string, wellbores bigint, {VOLUMES}, boe_prod double, prod_days int, "
        "gor double, well_type string",
        (2023, "05-001-00001", 2, 20.0, 6.0, 0.0, 21.0, 40, 0.3, "Heavy Oil"),
        (2023, "05-001-00002", 1, 0.0, 0.0, 0.0, 0.0, None, nan, "Inactive"),
    )


def test_production_grid(run_job):
    coordinates = [
        (39.125, -105.0),
        (39.249, -104.9),
        (39.2, -105.001),
        (42.0, -101.0),
        (42.001, -105.0),
        (nan, -105.0),
    ]
    completions = [
        make_completion(well, lat=lat, long=long)
        for well, (lat, long) in enumerate(coordinates)
    ]
    assert_table(
        run_job(
            totals.production_grid,
            [make_filing(well, oil_prod=2.0**well) for well in range(7)],
            completions,
        ),
        "report_year int, cell_lat double, cell_long double, wells bigint, oil_prod double, gas_prod double, "
        "flared_vented double",
        (2023, 39.125, -105.0, 2, 3.0, 0.0, 0.0),
        (2023, 39.125, -105.125, 1, 4.0, 0.0, 0.0),
        (2023, 42.0, -101.0, 1, 8.0, 0.0, 0.0),
        (2023, None, None, 3, 112.0, 0.0, 0.0),
    )


def test_vintage_type_curves(run_job):
    filings = [
        make_filing(well, oil_prod=oil)
        for well, oil in enumerate((1.0, 2.0, 4.0, 13.0, nan, 0.0, 5.0))
    ]
    filings += [make_filing(0, 2020, oil_prod=7.0), make_filing(0, 2019, oil_prod=7.0)]
    completions = [
        make_completion(well, first_prod_date=date(2020, 12, 31)) for well in range(6)
    ]
    assert_table(
        run_job(
            totals.vintage_type_curves,
            filings,
            [*completions, make_completion(6, first_prod_date=date(1900, 1, 1))],
        ),
        "vintage int, age_years int, wells bigint, mean_boe double, median_boe double",
        (2020, 0, 1, 7.0, 7.0),
        (2020, 3, 4, 5.0, 3.0),
    )


def test_rate_band_distribution(run_job):
    oil_and_days = [
        (-1.0, None),
        (5.0, None),
        (5.0, 0),
        (10.0, 10),
        (11.0, 10),
        (150.0, 10),
        (1000.0, 10),
        (1001.0, 10),
    ]
    rows = [
        make_filing(well, oil_prod=oil, prod_days=days)
        for well, (oil, days) in enumerate(oil_and_days)
    ]
    assert_table(
        run_job(totals.rate_band_distribution, [*rows, make_filing(api_seq_num=None)]),
        "report_year int, well_type string, band string, wells bigint, boe_prod double, flared_vented double, "
        "well_share double",
        (2023, "Heavy Oil", "not_producing", 1, -1.0, 0.0, 0.125),
        (2023, "Heavy Oil", "no_days", 2, 10.0, 0.0, 0.25),
        (2023, "Heavy Oil", "up_to_1", 1, 10.0, 0.0, 0.125),
        (2023, "Heavy Oil", "up_to_15", 2, 161.0, 0.0, 0.25),
        (2023, "Heavy Oil", "up_to_100", 1, 1000.0, 0.0, 0.125),
        (2023, "Heavy Oil", "above_100", 1, 1001.0, 0.0, 0.125),
    )


def test_report_folder_retains_superseded_versions_and_empty_years(run_job):
    filings = [
        make_filing(1, 2021, oil_prod=1.0),
        make_filing(2, 2021, oil_prod=2.0),
        make_filing(1, 2022, prod_days=0),
    ]
    completions = [
        make_completion(1, county="A"),
        make_completion(1, county="B"),
        make_completion(2, 2024),
    ]
    assert_table(
        run_job(report.maintain_report_folder, filings, completions),
        "version_no int, report_year int, is_current boolean, header string, n_rows bigint, matched_rows bigint, "
        "boe_prod double",
        (1, 2021, False, HEADER, 3, 2, 4.0),
        (2, 2021, True, HEADER, 2, 1, 3.0),
        *((1, year, False, HEADER, 0, 0, 0.0) for year in (2020, 2022, 2023)),
        *((2, year, True, HEADER, 0, 0, 0.0) for year in (1999, 2024)),
    )


def test_restart_skips_every_attempt_without_reissues(run_job):
    assert_table(
        run_job(storage.refresh_restart, [make_filing(oil_prod=1.0, gas_prod=6.0)]),
        "phase string, report_year int, version_no int, n_rows bigint, oil_prod double, gas_prod double, "
        "boe_prod double",
        *(
            (phase, 2023, 1, 1, 1.0, 6.0, 2.0)
            for phase in ("stopped", "restarted", "repeated")
        ),
    )
