"""Tests for versioned tables: incremental writes, version history and snapshot isolation."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_completion,
    get_file_mtimes,
    make_filing,
    create_df,
)
from tests.support.compare import assert_same_rows, get_shuffled_columns
from wellspark.operators.years import select_report_years
from wellspark.options import ReportOptions
from wellspark.plans.directory import directory_table, upsert_snapshots, well_directory
from wellspark.plans.report import production_summary, refresh_report
from wellspark.schemas import COMPLETIONS, PRODUCTION
from wellspark.sources.tables import read_table
from wellspark.sources.versioned import CSV, KeyedTable, ManifestLog, YearlyTable
from wellspark.workspace import (
    materialize,
    new_folder,
    scratch_tables,
    shared_folder,
    work_folder,
)


def test_replace_years_preserves_other_years_and_previous_version(spark, tmp_path):
    table = YearlyTable(spark, str(tmp_path))
    table.replace_years(
        spark.sql("VALUES (2020, 'a'), (2021, 'b') AS t(report_year, v)")
    )
    mtimes_before = get_file_mtimes(tmp_path)
    staged_write = table.write(spark.sql("SELECT 2021 report_year, 'c' v, 1 added"))
    assert_same_rows(table.read(), [(2020, "a"), (2021, "b")])

    assert table.publish(staged_write) == 2
    assert_same_rows(table.read(), [(2020, "a", None), (2021, "c", 1)])
    assert_same_rows(table.read(version=1), [(2020, "a"), (2021, "b")])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(LookupError):
        table.read(version=3)
    with pytest.raises(TypeError, match="another type for v"):
        table.replace_years(spark.sql("SELECT 2021 report_year, 5 v"))


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = YearlyTable(spark, str(tmp_path))
    df = spark.range(0, 4, 1, 2).withColumn("report_year", F.lit(2020))
    table.replace_years(df)
    with pytest.raises(Exception, match="disk full"):
        table.replace_years(
            df.filter(F.assert_true(F.col("id") < 3, "disk full").isNull())
        )
    assert_same_rows(table.read(), df)


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    log = ManifestLog(spark, str(tmp_path))
    base_manifest = log.latest()
    log.publish(base_manifest, writer="first")
    with pytest.raises(FileExistsError):
        log.publish(base_manifest, writer="second")
    assert log.get()["writer"] == "first"


def test_upserts_replace_and_delete_all_rows_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], buckets=1, max_writes=3)
    expected = {}
    for batch in (
        {"a": [1, 2], None: [3], "b": [4]},
        {"a": [5], "b": [-1]},
        {None: [6, 6]},
        {"b": [7], "a": [-1]},
    ):
        updates_df = spark.createDataFrame(
            [(k, v) for k, values in batch.items() for v in values], "k string, v int"
        )
        table.upsert(updates_df, delete_if=F.col("v") < 0)
        expected |= batch
        assert_same_rows(
            table.read(),
            [(k, v) for k, values in expected.items() for v in values if v > 0],
        )
    assert len(table.log.get()["writes"]["_bucket=0"]) == 2


def test_lookup_and_compaction_prune_unrelated_buckets(no_broadcasts, tmp_path):
    table = KeyedTable(no_broadcasts, str(tmp_path), ["id"], buckets=5, max_writes=2)
    table.rewrite(no_broadcasts.range(100).withColumn("v", F.lit("old")))
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(other_bucket_files) == 4
    for path in other_bucket_files:
        path.write_text("made-up damage that would fail any read")

    key_df = no_broadcasts.range(7, 8)
    table.upsert(key_df.withColumn("v", F.lit("new")))
    assert {len(writes) for writes in table.log.get()["writes"].values()} == {1}
    result_df = KeyedTable(no_broadcasts, str(tmp_path), ["id"]).lookup(key_df)
    assert get_shuffled_columns(result_df) == set()
    assert_same_rows(result_df, [(7, "new")])


def test_reports_are_rebuilt_only_for_changed_input_or_options(spark, tmp_path):
    reports = YearlyTable(spark, str(tmp_path), CSV)
    production = create_df(
        spark,
        [make_filing(1, 2020, oil_prod=1.0), make_filing(2, 2020, oil_prod=2.0)],
        PRODUCTION,
    )
    completions, updated_completions = (
        create_df(spark, [make_completion(**{name: "X"})], COMPLETIONS)
        for name in ("facility_num", "well_name")
    )
    assert refresh_report(reports, production, completions) == 1

    mtimes_before = get_file_mtimes(tmp_path)
    assert refresh_report(reports, production.repartition(3), completions) is None
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert refresh_report(reports, production, updated_completions) == 2
    assert (
        refresh_report(
            reports,
            production,
            updated_completions,
            ReportOptions(remove_co2_wells=False),
        )
        == 3
    )
    assert [
        reports.read(version).filter("well_name = 'X'").count() for version in (1, 2, 3)
    ] == [0, 1, 4]


def test_snapshot_upserts_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    completions = select_report_years(
        read_table(spark, odd_dir, "completions"), [2021, 2022, 2023]
    )
    directory = directory_table(spark, str(tmp_path))
    for year in (2022, 2023, 2021, 2022):
        upsert_snapshots(directory, select_report_years(completions, [year]))
    assert_same_rows(directory.read(), well_directory(completions))


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_fallback_does_not_modify_local_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_folder(session) == shared_folder(session)
    assert session.conf == {}


def test_outputs_are_stored_separately_from_intermediate_tables(spark):
    assert all(
        work_folder(spark) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert not Path(new_folder(spark, "report")).is_relative_to(
        Path(work_folder(spark)).parent
    )


def test_scratch_cleanup_deletes_only_scratch_tables(spark):
    with scratch_tables(spark, "numbers") as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        files = [Path(name.removeprefix("file:")) for name in scratch_df.inputFiles()]
        assert files and all(path.exists() for path in files)
        materialized_df = materialize(scratch_df, "numbers")
    assert not any(path.exists() for path in files)
    assert materialized_df.count() == 3
