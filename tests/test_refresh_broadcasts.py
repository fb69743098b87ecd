"""Test that a refresh does not broadcast data or history tables just because their files are small."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    DownloadHistoryBuilder,
    make_archive,
    make_completion,
    make_database,
    make_filing,
    write_rows,
)
from tests.support.compare import assert_same_rows, get_broadcast_columns
from wellspark.operators.joins import broadcast_if_small, apply_bloom_filter
from wellspark.queries import feeds
from wellspark.schemas import ARCHIVES, REFRESH_RUNS

TABLE_COLUMNS = {"content", "oil_prod", "well_name"}
HISTORY_COLUMNS = {"files", "stage", "drift", "zip_sha256", "passed_over"}


def make_yearly_archives(oil):
    return {
        2023: make_archive(
            2023,
            make_database(
                [make_filing(oil_prod=oil)], [make_completion(well_name="W")]
            ),
        )
    }


@pytest.fixture
def broadcast(spark, monkeypatch):
    """Return a set that accumulates the broadcast columns from the query plan of each write."""
    columns = set()
    dataframe_cls = type(spark.range(1))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(
            lambda df: columns.update(get_broadcast_columns(df)) or get_writer(df)
        ),
    )
    return columns


@pytest.fixture
def session(spark):
    """Return a session whose auto-broadcast threshold fits any one stored test table, but not a join of two."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    return session


def test_archives_to_reports_does_not_broadcast_data_or_history(
    session, broadcast, tmp_path
):
    downloads = DownloadHistoryBuilder()
    for feed_id, oil in ((1, 1), (1, 2), (2, 3)):
        downloads.run(feed_id, make_yearly_archives(oil), remove_co2_wells=feed_id == 1)
    write_rows(tmp_path / "refresh_runs.parquet", downloads.runs, REFRESH_RUNS)
    write_rows(tmp_path / "archives.parquet", downloads.archives, ARCHIVES)
    reports_df = feeds.archives_to_reports(session, str(tmp_path))
    assert not (broadcast | get_broadcast_columns(reports_df)) & (
        TABLE_COLUMNS | HISTORY_COLUMNS
    )
    assert_same_rows(reports_df.select("feed_id", "oil_prod"), [(1, 2.0), (2, 3.0)])


@pytest.mark.parametrize("n_listed", [0, 100_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_listed):
    filtered_df = apply_bloom_filter(
        spark.range(300_000), spark.range(n_listed), ["id"]
    )
    assert filtered_df.filter(F.col("id") < n_listed).count() == n_listed
    assert filtered_df.count() <= n_listed * 1.02


@pytest.mark.parametrize(("max_rows", "expected"), [(100, {"id"}), (99, set())])
def test_broadcast_if_small_never_broadcasts_other_join_side(spark, max_rows, expected):
    df = spark.range(1).selectExpr("id", "id + 5 AS oil_prod")
    joined_df = df.join(broadcast_if_small(spark.range(100), max_rows), "id")
    assert get_broadcast_columns(joined_df) == expected
    assert_same_rows(joined_df, [(0, 5)])
