"""Test the shuffle and storage footprint of loads and analyses."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from spendlens.operators.campaigns import campaign_days, with_rolling_metrics
from spendlens.operators.scaling import joins
from spendlens.plans import attribution
from spendlens.session import scratch_table, get_shared_dir, materialize_to_parquet
from spendlens.sources.results import ResultStore
from spendlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    frame,
    make_report,
    measure_shuffle_write,
    make_touchpoint,
    write_tables,
)

REPORTS = [
    make_report(
        f"c{i}",
        offset,
        60 + 50 * math.sin(i * 200 + offset),
        200 + 99 * math.cos(i * 200 + offset),
    )
    for i in range(30)
    for offset in range(120)
]


def test_initial_load_shuffles_each_row_once(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "month").table("campaign_reports")
    edge_case_reports = [
        make_report("odd", 0, 1, 1, roas=value)
        for value in (0.0, -0.0, math.nan, -math.nan, None, None)
    ]
    reports_df = frame(
        spark, "campaign_reports", REPORTS + REPORTS[:9] + edge_case_reports
    )
    shuffle_records, _ = measure_shuffle_write(
        spark, lambda: table.append_new(reports_df)
    )
    assert shuffle_records < 1.1 * len(REPORTS)
    assert_same_rows(
        table.read().filter("campaign_id != 'odd'"),
        frame(spark, "campaign_reports", REPORTS),
    )
    assert table.read().filter("campaign_id = 'odd'").count() == 3


def test_warehouse_and_result_tables_are_stored_with_zstd(spark, tmp_path):
    reports_df = frame(spark, "campaign_reports", REPORTS[:3])
    Warehouse(spark, str(tmp_path)).table("campaign_reports").append(reports_df)
    assert_same_rows(
        ResultStore(spark, str(tmp_path)).save("result", reports_df), reports_df
    )
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_campaign_day_ratios_are_stored_without_being_shuffled(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "month")
    reports_df = frame(spark, "campaign_reports", REPORTS)
    warehouse.table("campaign_reports").append(reports_df)
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: warehouse.refresh_campaign_days(reports_df)
    )
    stored_df = warehouse.campaign_days.read()
    _, full_shuffle_bytes = measure_shuffle_write(
        spark, stored_df.repartition("report_date").toArrow
    )
    assert shuffle_bytes < 1.15 * full_shuffle_bytes
    assert_same_rows(
        stored_df,
        with_rolling_metrics(campaign_days(reports_df)).select(stored_df.columns),
    )


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_late_data_merge_shuffles_existing_rows_at_most_twice(
    spark, tmp_path, monkeypatch, no_automatic_broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    warehouse = Warehouse(spark, str(tmp_path), "month")
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", REPORTS)})
    late_reports = [
        make_report(f"c{i}", offset, 1, 2) for i in range(25) for offset in (i, 115)
    ]
    late_reports += [
        make_report("c29", 3, 5, 5, platform="walmart"),
        make_report("new", 7, 1, 1),
    ]
    shuffle_records, _ = measure_shuffle_write(
        spark,
        lambda: warehouse.load(
            {"campaign_reports": frame(spark, "campaign_reports", late_reports)}
        ),
    )
    assert shuffle_records < 2 * len(REPORTS) + 20 * len(late_reports)
    stored_df = warehouse.campaign_days.read()
    expected_df = campaign_days(
        frame(spark, "campaign_reports", REPORTS + late_reports)
    )
    assert_same_rows(
        stored_df, with_rolling_metrics(expected_df).select(stored_df.columns)
    )


def list_intermediate_tables(spark):
    return set(Path(get_shared_dir(spark)).glob("spendlens/step-*"))


def test_scratch_table_cleans_up_only_its_own_directory_on_error(spark):
    materialized_df = materialize_to_parquet(spark.range(3))
    existing_tables = list_intermediate_tables(spark)
    with pytest.raises(LookupError), scratch_table(spark.range(5)) as scratch_df:
        assert (
            scratch_df.count() == 5
            and len(list_intermediate_tables(spark) - existing_tables) == 1
        )
        raise LookupError
    assert (
        list_intermediate_tables(spark) == existing_tables
        and materialized_df.count() == 3
    )


@pytest.fixture
def touches_dir(tmp_path):
    touches = [
        make_touchpoint(f"t{i}", f"u{i}", 0, i, campaign_id="c0") for i in range(200)
    ]
    return write_tables(
        tmp_path / "touches", touchpoints=touches, campaign_reports=REPORTS[:3]
    )


@pytest.fixture
def checkpoint_sizes(spark, monkeypatch):
    """Record the row count of each checkpoint. Checkpoints are uncompressed, and every scan reads all columns."""
    row_counts = [0]
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    return row_counts


def test_underperforming_touchpoints_does_not_checkpoint_all_rows(
    spark, touches_dir, checkpoint_sizes
):
    underperforming = attribution.underperforming_touchpoints(
        spark, touches_dir
    ).collect()
    assert sorted(row.touchpoint_id for row in underperforming) == sorted(
        f"t{i}" for i in range(50)
    )
    assert max(checkpoint_sizes) < 200
