"""Test that summarizing a stored table takes one shuffle, except for wells with too many rows for one task."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_api_number, make_filing, create_df
from tests.support.compare import assert_same_rows
from wellspark.operators.joins import ROWS_PER_TASK, build_hot_key_condition
from wellspark.plans import report
from wellspark.plans.report import production_summary, stored_production_summary
from wellspark.queries import storage
from wellspark.schemas import PRODUCTION
from wellspark.sources.tables import read_table
from wellspark.sources.versioned import YearlyTable


def test_refresh_restart_shuffles_and_sorts_once_per_write(
    run_job, monkeypatch, capsys
):
    original_write, plan_nodes = YearlyTable.write, []

    def spy_on_write(table, df, **kwargs):
        df.explain()
        plan_nodes.append(
            re.findall(r"- (Exchange|Sort|HashAggregate)\b", capsys.readouterr().out)
        )
        return original_write(table, df, **kwargs)

    monkeypatch.setattr(YearlyTable, "write", spy_on_write)
    reissue = [make_filing(oil_prod=2.0, issued_at=datetime(2024, 6, 1))]
    totals = run_job(
        storage.refresh_restart, [make_filing(oil_prod=1.0)] * 2, reissues=reissue * 2
    )
    expected = [("stopped", 1, 1.0), ("restarted", 2, 2.0), ("repeated", 2, 2.0)]
    assert_same_rows(totals.select("phase", "version_no", "oil_prod"), expected)
    assert plan_nodes == [["Sort", "Exchange"]] * 3


@pytest.mark.parametrize("rows_per_task", [2, ROWS_PER_TASK])
def test_edge_case_summary_matches_with_and_without_hot_keys(
    spark, odd_dir, rows_per_task
):
    edge_cases = [
        make_filing(year=2001, oil_prod=1.0, gas_prod=gas)
        for gas in (0.0, -0.0, None, None, math.nan, -math.nan)
    ]
    edge_cases += [
        make_filing(year=2001, oil_prod=1.0, **{column: None})
        for column in ("api_seq_num", "sidetrack_num", "name")
    ]
    production = read_table(spark, odd_dir, "production").unionByName(
        create_df(spark, edge_cases, PRODUCTION)
    )
    actual = stored_production_summary(production, rows_per_task=rows_per_task)
    expected = production_summary(production)
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)


def test_empty_input_returns_empty_summary(spark):
    assert stored_production_summary(create_df(spark, [], PRODUCTION)).collect() == []


def test_hot_keys_including_null_bypass_single_shuffle_path(spark, monkeypatch):
    filings = [
        make_filing(api_seq_num=well, oil_prod=float(n))
        for well in ("1", None)
        for n in range(20)
    ] + [make_filing(2)]
    wells_by_mode = {}

    def spy_on_summary(df, options, gather=False):
        wells_by_mode[gather] = {row.api_num for row in df.collect()}
        return production_summary(df, options, gather=gather)

    monkeypatch.setattr(report, "production_summary", spy_on_summary)
    summary = stored_production_summary(
        create_df(spark, filings, PRODUCTION), rows_per_task=10
    )
    assert wells_by_mode == {
        True: {make_api_number(2)},
        False: {make_api_number(1), None},
    }
    assert_same_rows(
        summary.select("api_num", "oil_prod"),
        [(make_api_number(1), 190.0), (None, 190.0), (make_api_number(2), 0.0)],
    )


def test_many_low_frequency_keys_do_not_make_hash_bucket_hot(spark):
    df = spark.range(5_000_000).selectExpr("if(id % 5 = 0, 0, id) AS k")
    assert (
        1_000_000
        <= df.filter(build_hot_key_condition(df, ["k"], rows_per_task=10)).count()
        < 1_001_000
    )
