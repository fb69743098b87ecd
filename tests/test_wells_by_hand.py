"""Tests for the well, operator and site jobs, using small inputs with hand-calculated expected results."""

import math
from datetime import date

from tests.support.builders import make_api_number, make_completion, make_filing
from tests.support.compare import assert_table
from wellspark.queries import models, wells


def make_completion_offset_north(well, metres):
    return make_completion(well, lat=36 + math.degrees(metres / 6_371_000), long=-105.0)


def test_well_production_history(run_job):
    oil_by_year = {2018: 4.0, 2019: 2.0, 2021: -1.0, 2022: 8.0}
    rows = [
        make_filing(1, year, oil_prod=volume) for year, volume in oil_by_year.items()
    ]
    assert_table(
        run_job(
            wells.well_production_history,
            [*rows, make_filing(1, 2019, gas_prod=6.0), make_filing(api_seq_num=None)],
        ),
        "api_num string, report_year int, boe_prod double, previous_boe double, boe_ratio double, cum_oil double, "
        "cum_gas double, peak_boe double",
        (make_api_number(1), 2018, 4.0, None, None, 4.0, 0.0, 4.0),
        (make_api_number(1), 2019, 3.0, 4.0, 0.75, 6.0, 6.0, 4.0),
        (make_api_number(1), 2021, -1.0, None, None, 5.0, 6.0, 4.0),
        (make_api_number(1), 2022, 8.0, -1.0, None, 13.0, 6.0, 8.0),
    )


def test_well_type_transitions(run_job):
    rows = [
        make_filing(1, 2020, oil_prod=1.0),
        make_filing(1, 2021),
        make_filing(1, 2023),
        make_filing(2, 2020),
        make_filing(3, 2020),
    ]
    rows += [
        make_filing(4, 2021, gas_prod=1.0),
        make_filing(5, 2020),
        make_filing(5, 2021),
        make_filing(year=2024, api_seq_num=None),
    ]
    assert_table(
        run_job(wells.well_type_transitions, rows),
        "report_year int, from_type string, to_type string, wells bigint",
        (2021, "Heavy Oil", "Inactive", 1),
        (2021, "Inactive", "Absent", 2),
        (2021, "Absent", "Coal Bed Methane", 1),
        (2021, "Inactive", "Inactive", 1),
        (2024, "Inactive", "Absent", 1),
    )


def test_idle_well_spells(run_job):
    rows = [
        make_filing(1, year, oil_prod=float(year == 2020))
        for year in (2015, 2016, 2018, 2020, 2021)
    ]
    rows += [make_filing(2), make_filing(api_seq_num=None)]
    assert_table(
        run_job(wells.idle_well_spells, rows, [make_completion(well_bore_status="si")]),
        "api_num string, from_year int, to_year int, n_years int, resumed_year int, well_bore_status string",
        (make_api_number(1), 2015, 2016, 2, 2020, "si"),
        (make_api_number(1), 2018, 2018, 1, 2020, "si"),
        (make_api_number(1), 2021, 2021, 1, None, "si"),
        (make_api_number(2), 2023, 2023, 1, None, None),
    )


def test_well_status_history(run_job):
    statuses = [
        (2015, "PR"),
        (2016, "pr"),
        (2016, None),
        (2018, "PR"),
        (2019, "SI"),
        (2019, "PR"),
        (2020, None),
    ]
    rows = [
        make_completion(1, year, well_bore_status=status) for year, status in statuses
    ]
    assert_table(
        run_job(
            wells.well_status_history,
            completions=[*rows, make_completion(year=2020, api_num=None)],
        ),
        "api_num string, from_year int, to_year int, status string, is_current boolean",
        (make_api_number(1), 2015, 2016, "PR", False),
        (make_api_number(1), 2018, 2018, "PR", False),
        (make_api_number(1), 2019, 2019, "PR,SI", False),
        (make_api_number(1), 2020, 2020, "", True),
    )


def test_summary_with_completions_as_of(run_job):
    filings = [
        *(make_filing(1, year) for year in (2018, 2020, 2021)),
        make_filing(api_seq_num=None, oil_prod=1.0),
    ]
    completions = [
        make_completion(1, 2019, well_bore_status="PR", county="undated"),
        make_completion(
            1,
            2019,
            well_bore_status="SI",
            county="dated",
            first_prod_date=date(2001, 1, 1),
        ),
        make_completion(1, 2021, facility_num="7"),
        make_completion(1, 2022, county="later"),
        make_completion(api_num=None, county="no key"),
    ]
    assert_table(
        run_job(wells.summary_with_completions_as_of, filings, completions),
        "report_year int, api_num string, boe_prod double, well_type string, snapshot_year int, "
        "well_bore_status string, facility_num string, county string",
        (2018, make_api_number(1), 0.0, "Inactive", None, None, None, None),
        (2020, make_api_number(1), 0.0, "Inactive", 2019, "SI", None, "dated"),
        (2021, make_api_number(1), 0.0, "Inactive", 2021, None, "7", None),
        (2023, None, 1.0, "Heavy Oil", None, None, None, None),
    )


def test_operator_directory(run_job):
    names = [
        (1, 2018, "OLD"),
        (1, 2020, "b"),
        (2, 2020, " B "),
        (3, 2020, "A"),
        (3, 2021, " "),
    ]
    rows = [make_filing(well, year, name=name) for well, year, name in names]
    rows += [
        make_filing(name=name, operator_num=20, api_seq_num=None)
        for name in ("É", "É", "E")
    ]
    assert_table(
        run_job(
            wells.operator_directory,
            [
                *rows,
                make_filing(operator_num=30, name=None),
                make_filing(operator_num=None),
            ],
        ),
        "operator_num bigint, name string, n_names bigint, first_year int, last_year int, wells bigint",
        (10, "B", 3, 2018, 2021, 3),
        (20, "E", 2, 2023, 2023, 0),
        (30, None, 0, 2023, 2023, 1),
    )


def test_operator_transfers(run_job):
    rows = [
        make_filing(1, 2015),
        make_filing(1, 2016, name="RENAMED", oil_prod=1.0),
        make_filing(1, 2016, operator_num=20, gas_prod=6.0),
        make_filing(1, 2017, operator_num=None),
        make_filing(1, 2019, oil_prod=1.0),
        make_filing(1, 2019, operator_num=20, gas_prod=7.0),
        make_filing(2, 2019, operator_num=30),
    ]
    assert_table(
        run_job(wells.operator_transfers, rows),
        "api_num string, report_year int, previous_year int, from_operator bigint, to_operator bigint",
        (make_api_number(1), 2019, 2016, 10, 20),
    )


def test_operator_succession(run_job):
    operators_by_well = {1: (1, 2, 4, 5), 2: (1, 3), 3: (5, 6)}
    rows = [
        make_filing(well, 2015 + n, operator_num=number)
        for well in operators_by_well
        for n, number in enumerate(operators_by_well[well])
    ]
    assert_table(
        run_job(wells.operator_succession, rows),
        "operator_num bigint, last_year int, heir bigint, final_operator bigint, hops int",
        (1, 2015, 2, 5, 3),
        (2, 2016, 4, 5, 2),
        (3, 2016, None, 3, 0),
        (4, 2017, 5, 5, 1),
        (5, 2018, None, 5, 0),
        (6, 2016, None, 6, 0),
    )


def test_operator_output_bridge(run_job):
    holdings = [
        (1, 2020, 10),
        (1, 2021, 10),
        (2, 2020, 10),
        (2, 2021, 20),
        (3, 2020, 10),
        (3, 2021, None),
    ]
    holdings += [(4, 2018, 30), (4, 2021, 10), (5, 2021, 10), (1, 2021, 20)]
    rows = [
        make_filing(well, year, operator_num=number, oil_prod=2.0**n)
        for n, (well, year, number) in enumerate(holdings)
    ]
    assert_table(
        run_job(wells.operator_output_bridge, rows),
        "report_year int, operator_num bigint, kept_before_boe double, divested_boe double, stopped_boe double, "
        "kept_boe double, acquired_boe double, resumed_boe double, new_boe double",
        (2021, 10, 1.0, 4.0, 16.0, 2.0, 0.0, 128.0, 256.0),
        (2021, 20, 0.0, 0.0, 0.0, 0.0, 520.0, 0.0, 0.0),
    )


def test_facility_identity_resolves_long_transitive_chain(run_job):
    chain = [
        make_completion(well, 2020 + step, facility_num=str(9 + well + step))
        for well in range(80)
        for step in (0, 1)
    ]
    unlinked = [
        make_completion(api_num=None, facility_num=number) for number in ("9", "alone")
    ]
    assert_table(
        run_job(
            wells.facility_identity,
            completions=[*chain, *unlinked, make_completion(99)],
        ),
        "facility_num string, site_id string, site_numbers bigint, site_wells bigint",
        *((str(number), "10", 81, 80) for number in range(9, 90)),
        ("alone", "alone", 1, 0),
    )


def test_well_pad_clusters_resolve_long_transitive_chain(run_job):
    rows = [
        *(make_completion_offset_north(well, 49 * well) for well in range(80)),
        make_completion_offset_north(80, 49 * 79 + 51),
        make_completion(81),
    ]
    assert_table(
        run_job(wells.well_pad_clusters, completions=rows),
        "api_num string, pad_id string, pad_wells bigint",
        *((make_api_number(well), make_api_number(0), 80) for well in range(80)),
        (make_api_number(80), make_api_number(80), 1),
        (make_api_number(81), None, None),
    )


def test_nearest_offset_well(run_job):
    rows = [
        make_completion_offset_north(well, metres)
        for well, metres in enumerate((0, 0, 45, 90, 150, 600_000))
    ]
    assert_table(
        run_job(wells.nearest_offset_well, completions=[*rows, make_completion(6)]),
        "api_num string, offset_api_num string, distance_m double",
        (make_api_number(0), make_api_number(4), 150.0),
        (make_api_number(1), make_api_number(4), 150.0),
        (make_api_number(2), make_api_number(4), 105.0),
        (make_api_number(3), make_api_number(4), 60.0),
        (make_api_number(4), make_api_number(3), 60.0),
        (make_api_number(5), make_api_number(4), 599_850.0),
        (make_api_number(6), None, None),
    )


def test_single_pad_has_no_offset_well(run_job):
    result = run_job(
        wells.nearest_offset_well,
        completions=[
            make_completion_offset_north(1, 0),
            make_completion_offset_north(2, 10),
        ],
    )
    assert sorted(result.collect()) == [
        (make_api_number(1), None, None),
        (make_api_number(2), None, None),
    ]


def test_decline_curve_fit(run_job):
    oil_by_year = {2015: 160.0, 2016: 80.0, 2017: math.nan, 2018: 20.0, 2019: 10.0}
    rows = [
        make_filing(well, year, oil_prod=oil_by_year[year])
        for well in (1, 2)
        for year in oil_by_year
        if (well, year) != (2, 2019)
    ]
    assert_table(
        run_job(
            models.decline_curve_fit,
            [*rows, make_filing(2, 2019, oil_prod=10.0, prod_days=0)],
        ),
        "api_num string, n_years int, first_year int, last_year int, initial_rate double, yearly_factor double, "
        "next_rate double",
        (make_api_number(1), 4, 2015, 2019, 16.0, 0.5, 0.5),
    )


def test_well_survival_curve(run_job):
    well_histories = [
        (2015, {2015: "PR", 2016: " pa", 2017: "PR", 2018: "PA"}),
        (2015, {2015: "PR", 2016: None, 2018: "PR"}),
        (2014, {2015: "PR", 2016: "PR", 2017: "PA"}),
        (2015, {2015: "PA", 2016: "PA"}),
        (2020, {2015: "DG", 2016: "PA"}),
        (1900, {2015: "PR", 2016: "PA"}),
    ]
    rows = [
        make_completion(
            well,
            year,
            well_bore_status=status,
            first_prod_date=date(first_prod_year, 1, 1),
        )
        for well, (first_prod_year, statuses) in enumerate(well_histories)
        for year, status in statuses.items()
    ]
    assert_table(
        run_job(models.well_survival_curve, completions=rows * 2),
        "age_years int, at_risk bigint, plugged bigint, survival double",
        (1, 2, 1, 0.5),
        (2, 1, 0, 0.5),
        (3, 2, 1, 0.25),
    )
