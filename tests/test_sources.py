"""Round-trip tests for CSV, per-year Parquet files, SQL databases and archives."""

import csv
import json
import random
from math import inf, nan

import pytest

from tests.support.builders import make_completion, create_df, write_rows
from tests.support.compare import assert_same_rows
from wellspark.operators.cleaning import MissingColumnsError
from wellspark.schemas import COMPLETIONS, DATABASE_TABLES, build_schema
from wellspark.sources.tables import scan_yearly_parquet


def test_scan_yearly_parquet_reads_files_listed_in_manifest(spark, tmp_path):
    column_types = DATABASE_TABLES["completions"]
    columns_by_year = {
        2020: list(column_types)[:-1],
        2021: list(reversed(column_types)),
        2022: ["api_num"],
    }
    row = make_completion(well_name=" é ", lat=39.0, formation_code="A")
    for year, columns in columns_by_year.items():
        write_rows(
            tmp_path / f"{year}.parquet",
            [row, row],
            build_schema(**{name: column_types[name] for name in columns}),
        )
    entries = {
        f"h{y}": {"year": y, "completions_path": f"{tmp_path}/{y}.parquet"}
        for y in (*columns_by_year, 2019)
    }
    manifest = tmp_path / "metadata.json"
    manifest.write_text(json.dumps(entries, indent=2))

    def scan(*years):
        return scan_yearly_parquet(spark, str(manifest), "completions", years)

    expected = [
        {**row, "report_year": 2020, "formation_code": None},
        {**row, "report_year": 2021},
    ] * 2
    assert_same_rows(scan(2020, 2021, 2023), create_df(spark, expected, COMPLETIONS))
    assert scan(2023).isEmpty()
    with pytest.raises(MissingColumnsError, match="2022"):
        scan(2021, 2022)
    manifest.write_text(json.dumps(entries)[:-1])
    with pytest.raises(ValueError, match="unreadable"):
        scan(2020)
