"""Test the data-quality jobs on small inputs with hand-calculated expected results."""

from datetime import date, datetime
from math import inf, nan

from tests.support.builders import make_api_number, make_completion, make_filing
from tests.support.compare import assert_table
from wellspark.queries import quality
from wellspark.schemas import COMPLETIONS, PRODUCTION

PLACE = {"lat": 39.0, "long": -105.0}


def test_validate_completions(run_job):
    rows = [
        make_completion(1, lat=36.0, long=-101.0, first_prod_date=date(2024, 12, 31)),
        make_completion(2, lat=42.0, long=-110.0, first_prod_date=date(1900, 1, 2)),
        make_completion(3, lat=nan, long=-105.0),
        *[make_completion(4, first_prod_date=date(2025, 1, 1), **PLACE)] * 2,
        make_completion(api_num=f"{make_api_number(5)}\n", **PLACE),
        make_completion(api_num=None, lat=39.0, first_prod_date=date(1900, 1, 1)),
    ]
    result = run_job(quality.validate_completions, completions=rows)
    assert result.drop("reasons").schema == COMPLETIONS
    assert_table(
        result.select("api_num", "reasons"),
        "api_num string, reasons string",
        (make_api_number(3), "bad_location"),
        *[(make_api_number(4), "bad_date")] * 2,
        (f"{make_api_number(5)}\n", "bad_key"),
        (None, "bad_key,bad_location,bad_date"),
    )


def test_repair_completions_fixes_keys_and_coordinates(run_job):
    rows = [
        make_completion(api_num="05-1-23-0", lat=-105.0, long=39.0),
        make_completion(api_num=" 050010002400 ", lat=39.0, long=105.0),
        make_completion(api_num="05-001-00025", lat=0.0, long=0.0),
        make_completion(api_num=None, **PLACE),
    ]
    assert_table(
        run_job(quality.repair_completions, completions=rows).select(
            "api_num", "lat", "long", "repairs"
        ),
        "api_num string, lat double, long double, repairs string",
        (make_api_number(23), 39.0, -105.0, "key,location"),
        (make_api_number(24), 39.0, -105.0, "key,location"),
        ("05-001-00025", 0.0, 0.0, ""),
        (None, 39.0, -105.0, ""),
    )


def test_repair_completions_fixes_dates_only_when_unambiguous(run_job):
    cases = [
        (1, 2015, date(2025, 5, 1), date(2025, 5, 1)),
        (1, 2024, date(2025, 5, 1), date(2025, 5, 1)),
        (2, 2015, date(2108, 5, 1), date(2008, 5, 1)),
        (3, 2015, date(2038, 5, 1), date(1938, 5, 1)),
        (3, 2016, date(1938, 5, 1), date(1938, 5, 1)),
        (4, 2015, date(2038, 5, 1), date(2038, 5, 1)),
        (5, 2015, date(2200, 1, 1), date(2200, 1, 1)),
        (6, 2015, date(1900, 1, 1), None),
    ]
    rows = [
        make_completion(well, year, first_prod_date=original)
        for well, year, original, _ in cases
    ]
    assert_table(
        run_job(quality.repair_completions, completions=rows).select(
            "api_num", "first_prod_date", "repairs"
        ),
        "api_num string, first_prod_date date, repairs string",
        *(
            (make_api_number(well), repaired, "" if repaired == original else "date")
            for well, _, original, repaired in cases
        ),
    )


def test_missing_filings(run_job):
    statuses = [
        (1, 2020, "PR"),
        (1, 2022, " pr"),
        (1, 2022, "PR"),
        (1, 2023, "SI"),
        (2, 2022, "PR"),
    ]
    completions = [
        make_completion(well, year, well_bore_status=status)
        for well, year, status in statuses
    ]
    filings = [
        make_filing(1, 2020, operator_num=7),
        make_filing(1, 2020, operator_num=8),
        make_filing(2, 2023),
    ]
    assert_table(
        run_job(
            quality.missing_filings,
            filings,
            [*completions, make_completion(api_num=None, well_bore_status="PR")],
        ),
        "report_year int, api_num string, last_filed_year int, last_operator_num bigint",
        (2022, make_api_number(1), 2020, 7),
        (2022, make_api_number(2), None, None),
    )


def test_reissue_churn(run_job):
    a = make_filing(1, oil_prod=nan)
    b = make_filing(2)
    c = make_filing(3)
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    reissues = [
        {**row, "issued_at": issued_at}
        for issued_at, rows in ((may, [a, b, c]), (june, [c, c]))
        for row in rows
    ]
    assert_table(
        run_job(
            quality.reissue_churn, [a, a, b, make_filing(9, 2022)], reissues=reissues
        ),
        "report_year int, issued_at timestamp_ntz, kept_rows bigint, added_rows bigint, withdrawn_rows bigint",
        (2023, may, 2, 1, 1),
        (2023, june, 1, 1, 2),
    )


def test_column_profile(run_job):
    rows = [
        make_filing(name=name, oil_prod=oil)
        for name, oil in (("a", nan), ("A", -1.0), ("", 3.0), (None, None), ("a", 3.0))
    ]
    result = run_job(
        quality.column_profile,
        rows,
        [make_completion(year=2022, lat=nan, first_prod_date=date(2001, 1, 1))],
    )
    assert result.count() == len(PRODUCTION) + len(COMPLETIONS) - 2
    assert_table(
        result.filter(
            "column_name IN ('name', 'oil_prod', 'prod_days', 'gas_prod', 'lat', 'first_prod_date')"
        ),
        "table_name string, report_year int, column_name string, n_rows bigint, n_null bigint, n_distinct bigint, "
        "min_value double, max_value double",
        ("production", 2023, "name", 5, 1, 3, None, None),
        ("production", 2023, "oil_prod", 5, 1, 3, -1.0, 3.0),
        ("production", 2023, "prod_days", 5, 0, 1, 10.0, 10.0),
        ("production", 2023, "gas_prod", 5, 5, 0, None, None),
        ("completions", 2022, "lat", 1, 0, 1, None, None),
        ("completions", 2022, "first_prod_date", 1, 0, 1, None, None),
    )


def test_join_coverage(run_job):
    filings = [
        make_filing(1, oil_prod=1.0),
        make_filing(2, oil_prod=10.0),
        make_filing(3, oil_prod=100.0, prod_days=0),
    ]
    filings += [
        make_filing(api_seq_num=None, oil_prod=1000.0),
        make_filing(1, 2020, oil_prod=2.0),
        make_filing(1, 2019),
    ]
    completions = [
        make_completion(1),
        make_completion(1),
        make_completion(2, county="A"),
        make_completion(2),
        make_completion(3, 2022),
    ]
    assert_table(
        run_job(
            quality.join_coverage,
            filings,
            [*completions, make_completion(4), make_completion(api_num=None)],
        ),
        "report_year int, unmatched bigint, matched_once bigint, matched_often bigint, unused_completions bigint, "
        "boe_prod double, joined_boe double",
        (2020, 0, 1, 0, 4, 2.0, 2.0),
        (2023, 2, 1, 1, 2, 1111.0, 1121.0),
    )


def test_co2_filter_audit(run_job):
    filings = [
        make_filing(well, prod_days=days, gas_prod=2.0**well)
        for well, days in enumerate((0, None, -1, 5, 5))
    ]
    gas_types = [
        (0, 2023, "CO2"),
        (0, 2023, "NG"),
        (2, 2023, "co2"),
        (3, 2023, " CO2"),
        (4, 2022, "CO2"),
    ]
    assert_table(
        run_job(
            quality.co2_filter_audit,
            filings,
            [
                make_completion(well, year, gas_type=gas_type)
                for well, year, gas_type in gas_types
            ],
        ),
        "report_year int, dropped boolean, is_co2 boolean, wells bigint, oil_prod double, gas_prod double",
        (2023, True, True, 1, 0.0, 1.0),
        (2023, True, False, 1, 0.0, 2.0),
        (2023, False, True, 1, 0.0, 4.0),
        (2023, False, False, 2, 0.0, 24.0),
    )


def test_collapsed_formation_losses(run_job):
    formations = {1: ("A", "B", "C", "C"), 2: ("A", " a", None)}
    rows = [
        make_filing(well, formation_code=code, oil_prod=1.0, gas_prod=12.0)
        for well in formations
        for code in formations[well]
    ]
    rows += [
        make_filing(3, formation_code=code, sidetrack_num=sidetrack)
        for code in "AB"
        for sidetrack in ("0", None)
    ]
    assert_table(
        run_job(quality.collapsed_formation_losses, rows),
        "report_year int, api_num string, lost_rows bigint, lost_oil double, lost_gas double, lost_boe double",
        (2023, make_api_number(1), 2, 2.0, 24.0, 6.0),
        (2023, make_api_number(3), 1, 0.0, 0.0, 0.0),
    )


def test_daily_rate_discrepancy(run_job):
    days = {
        (1, 2020): (300, 200),
        (2, 2023): (100, 0, -50, None),
        (3, 2023): (10, 10),
        (4, 2023): (0, -1),
    }
    rows = [
        make_filing(*key, prod_days=n, oil_prod=600.0)
        for key in days
        for n in days[key]
    ]
    assert_table(
        run_job(quality.daily_rate_discrepancy, rows),
        "report_year int, api_num string, n_filings bigint, prod_days int, summed_days int, boed double, "
        "boed_max_days double, boed_summed_days double",
        (2020, make_api_number(1), 2, 300, 366, 5.0, 4.0, 1200 / 366),
        (2023, make_api_number(2), 4, 100, 100, inf, 24.0, 24.0),
    )


def test_flared_gas_reclassification(run_job):
    volumes = [(1.0, 101.0, 1.0), (0.0, 5.0, 5.0), (0.0, 0.0, 3.0), (1.0, 5.0, None)]
    rows = [
        make_filing(n, oil_prod=oil, gas_prod=gas, flared_vented=flared)
        for n, (oil, gas, flared) in enumerate(volumes)
    ]
    assert_table(
        run_job(quality.flared_gas_reclassification, rows),
        "report_year int, api_num string, gor double, well_type string, gor_added double, type_added string, "
        "gor_removed double, type_removed string",
        (
            2023,
            make_api_number(0),
            101.0,
            "Wet Gas",
            102.0,
            "Wet Gas",
            100.0,
            "Light Oil",
        ),
        (
            2023,
            make_api_number(1),
            inf,
            "Coal Bed Methane",
            inf,
            "Coal Bed Methane",
            nan,
            "Inactive",
        ),
        (
            2023,
            make_api_number(2),
            nan,
            "Inactive",
            inf,
            "Coal Bed Methane",
            -inf,
            "Heavy Oil",
        ),
    )


def test_gas_balance(run_job):
    at_tolerance = make_filing(
        1,
        gas_prod=100.0,
        gas_sales=90.0,
        gas_shrinkage=4.0,
        gas_used_on_lease=3.0,
        flared_vented=2.0,
    )
    other_filings = [
        make_filing(2, gas_prod=100.0, gas_sales=102.0),
        make_filing(3, operator_num=None),
        make_filing(4, operator_num=None, gas_prod=-5.0),
    ]
    assert_table(
        run_job(quality.gas_balance, [at_tolerance, at_tolerance, *other_filings]),
        "report_year int, operator_num bigint, n_filings bigint, n_unbalanced bigint, gas_prod double, "
        "accounted_gas double, absolute_gap double",
        (2023, 10, 2, 1, 200.0, 201.0, 3.0),
        (2023, None, 2, 1, -5.0, 0.0, 5.0),
    )


def test_production_spikes(run_job):
    gas_by_well = {
        1: (10.0, 10.0, 10.0, 30.0, 400.0, 410.0),
        2: (10.0, 10.0, 10.0, 9000.0, inf, nan, 0.0),
    }
    rows = [
        make_filing(well, 2015 + n, gas_prod=volume)
        for well in gas_by_well
        for n, volume in enumerate(gas_by_well[well])
    ]
    assert_table(
        run_job(quality.production_spikes, rows),
        "api_num string, report_year int, gas_rate double, median_rate double",
        (make_api_number(1), 2020, 41.0, 2.0),
    )
