"""Test that a refresh avoids repeated scans of the same rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    DownloadHistoryBuilder,
    make_archive,
    make_completion,
    make_database,
    make_filing,
)
from tests.support.compare import assert_same_rows
from wellspark.operators import joins


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def history():
    """Build a history of five runs: initial, unchanged, changed filter, no years and failed conversion."""
    zips = {
        year: make_archive(
            year, make_database([make_filing(oil_prod=year)], [make_completion()])
        )
        for year in (2022, 2023)
    }
    downloads = DownloadHistoryBuilder()
    downloads.run(1, zips, report_years=[2023, 2022, 2023])
    downloads.run(1, zips, remove_co2_wells=True)
    downloads.run(1, zips, remove_co2_wells=False)
    downloads.run(2, {})
    # Simulate a corrupt database with synthetic bytes.
    downloads.run(3, {2023: make_archive(2023, b"{")}, with_transform=None)
    return downloads


@pytest.mark.parametrize("n_rows", [0, 100])
def test_find_hot_keys_scans_once_when_no_key_exceeds_row_limit(spark, n_rows):
    df, rows_read = with_read_counter(
        spark.range(n_rows).withColumn("k", F.col("id") % 10)
    )
    assert joins.find_hot_keys(df, ["k"], rows_per_task=10).collect() == []
    assert rows_read.value == n_rows


def test_frequent_key_is_hot_only_above_share_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 1 / 4)
    key_counts = {"a": 5, "b": 5, "c": 5, "d": 25, "e": 26, None: 34}
    df = spark.createDataFrame(
        [(key,) for key, count in key_counts.items() for _ in range(count)], "k string"
    )
    assert_same_rows(
        joins.find_hot_keys(df, ["k"], rows_per_task=4), [("e", 7), (None, 9)]
    )
