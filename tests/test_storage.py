"""Test that loads are idempotent, order-independent and restartable, and that exports round-trip unchanged."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens import Period
from spendlens.operators.campaigns import campaign_days, with_rolling_metrics
from spendlens.plans import feeds
from spendlens.session import create_literal_df
from spendlens.sources.csv_files import read_csv
from spendlens.sources.keyword_history import KeywordHistory
from spendlens.sources.results import ResultStore
from spendlens.sources.schemas import SchemaError, conform_to_schema
from spendlens.sources.stored import DatePartitionedTable, VersionedTable
from spendlens.sources.tables import read_table
from spendlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    make_feed_record,
    frame,
    index_by_key,
    make_timestamp,
    get_physical_plan,
    make_report,
    write_tables,
)


def stop(*_):
    raise RuntimeError("stopped")


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def assert_campaign_days_match_full_load(warehouse, reports_df):
    stored_df = warehouse.campaign_days.read()
    assert_same_rows(
        stored_df,
        with_rolling_metrics(campaign_days(reports_df)).select(stored_df.columns),
    )


def test_uncommitted_files_from_interrupted_write_are_ignored(spark, tmp_path):
    reports_df = frame(spark, "campaign_reports", [make_report("c", 0, 1, 1)])
    table = Warehouse(spark, str(tmp_path)).table("campaign_reports")
    # A completed task's output is staged in this directory until the job commits.
    replace(table, path=f"{table.path}/_temporary/0/task_1_0001_m_000000").append(
        reports_df
    )
    table.append_new(reports_df)
    assert_same_rows(table.read(), reports_df)


def test_invalid_sources_are_rejected_before_any_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    reports_df = frame(spark, "campaign_reports", [make_report("c", 0, 1, 1)])
    with pytest.raises(SchemaError, match="competitors"):
        warehouse.load({"campaign_reports": reports_df, "competitors": reports_df})
    with pytest.raises(SchemaError, match="clicks"):
        warehouse.load({"campaign_reports": reports_df.drop("clicks")})
    with pytest.raises(SchemaError, match="keyword_id"):
        KeywordHistory(spark, str(tmp_path)).append(reports_df)
    assert list_parquet_files(tmp_path) == []


def test_string_dates_are_parsed_and_optional_columns_added(spark):
    reports_df = frame(spark, "campaign_reports", [make_report("c", 0, 1.5, 2)])
    raw_df = reports_df.withColumn(
        "report_date", reports_df.report_date.cast("string")
    ).drop("roas")
    assert_same_rows(conform_to_schema(raw_df, "campaign_reports"), reports_df)


def test_reads_csv_source_with_column_aliases(spark, tmp_path):
    lines = [
        "campaign_id,platform,date,spend,sales,impressions,clicks,orders",
        f"c,amazon,{day(0)} 09:30:00,1.5,2,,,",
    ]
    (tmp_path / "campaign_reports.csv").write_text("\n".join(lines))
    expected_df = frame(
        spark, "campaign_reports", [make_report("c", 0, 1.5, 2, load_date=None)]
    )
    assert_same_rows(read_table(spark, str(tmp_path), "campaign_reports"), expected_df)
    with pytest.raises(FileNotFoundError, match="touchpoints"):
        read_table(spark, str(tmp_path), "touchpoints")


def test_append_new_deduplicates_regardless_of_batch_contents(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("campaign_reports")
    early, late, undated = (
        make_report("c", 0, 1, 1, load_date=load_date)
        for load_date in (day(1), day(9), None)
    )
    for batch in ([late, undated], [early], [undated], [late, early]):
        table.append_new(frame(spark, "campaign_reports", batch))
    assert_same_rows(
        table.read(), frame(spark, "campaign_reports", [early, late, undated])
    )


def test_versioned_table_scans_only_required_revisions(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "key string, value bigint",
        ("key",),
        "ascii(key)",
        fan_in=2,
    )
    assert table.current().isEmpty()
    for revision, keys in [
        (0, "a"),
        (1, "b"),
        (1, "b"),
        (2, "b"),
        (3, "c"),
        (4, ""),
        (5, "d"),
        (6, "c"),
    ]:
        table.publish(
            revision,
            create_literal_df(spark, [(key, revision) for key in keys], table.schema),
        )
    assert dict(table.current().collect()) == {"a": 0, "b": 2, "c": 6, "d": 5}
    assert {Path(file).parents[1].name for file in table.current().inputFiles()} == {
        f"revision={n}" for n in (3, 5, 6)
    }
    previous_df = table.before(
        2, among=create_literal_df(spark, [("b",)], "key string")
    )
    assert dict(previous_df.collect()) == {"b": 1}
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+L = 98", get_physical_plan(previous_df)
    )


def test_late_report_is_merged_without_reaggregating_other_campaign_days(
    spark, tmp_path
):
    history = [
        make_report(f"c{index}", offset, offset + 1, index)
        for index in range(20)
        for offset in range(250)
    ]
    late_reports = [make_report("c7", 100, -50, 3, load_date=day(249))]
    warehouse = Warehouse(spark, str(tmp_path), "month")
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", history)})
    files_before = set(list_parquet_files(warehouse.campaign_days.path))
    # Append directly to the log, bypassing load(). This row would affect the result if its campaign-day were reaggregated.
    warehouse.table("campaign_reports").append(
        frame(spark, "campaign_reports", [make_report("c8", 100, 999, 0)])
    )
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", late_reports)})

    assert_campaign_days_match_full_load(
        warehouse, frame(spark, "campaign_reports", history + late_reports)
    )
    changed_days = index_by_key(
        warehouse.changed_days(frame(spark, "campaign_reports", late_reports)),
        "campaign_id",
        "report_date",
    )
    assert set(changed_days) == {("c7", day(offset)) for offset in range(100, 190)}
    rewritten_partitions = {
        file.parent.name
        for file in files_before - set(list_parquet_files(warehouse.campaign_days.path))
    }
    assert rewritten_partitions == {
        f"month_start={date.replace(day=1)}" for _, date in changed_days
    }


def test_partition_lost_in_interrupted_overwrite_is_rebuilt(
    spark, tmp_path, monkeypatch
):
    history = [make_report("c", 0, 1, 1), make_report("other", 30, 2, 2)]
    late_reports = [make_report("c", 30, 3, 3)]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", history)})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(DatePartitionedTable, "_writer", stop)
        warehouse.refresh_campaign_days(frame(spark, "campaign_reports", late_reports))
    list_parquet_files(warehouse.campaign_days.path)[-1].unlink()
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", late_reports)})
    assert_campaign_days_match_full_load(
        warehouse, frame(spark, "campaign_reports", history + late_reports)
    )


@pytest.mark.parametrize("grain", ["week", "month"])
def test_late_report_refreshes_following_days_without_rewriting_earlier_partitions(
    spark, tmp_path, grain
):
    history = [
        make_report("c", offset, offset + 1, 7 * offset) for offset in range(130)
    ]
    late_reports = [
        make_report("c", 100, -50, 3, load_date=day(129)),
        make_report("c", 101, 5, 5, platform="walmart"),
    ]
    warehouse = Warehouse(spark, str(tmp_path), grain)
    warehouse.load({"campaign_reports": frame(spark, "campaign_reports", history)})
    earliest_file = list_parquet_files(warehouse.campaign_days.path)[0]
    for _ in range(2):
        warehouse.load(
            {"campaign_reports": frame(spark, "campaign_reports", late_reports)}
        )
    assert_campaign_days_match_full_load(
        warehouse, frame(spark, "campaign_reports", history + late_reports)
    )
    assert earliest_file.exists()


def test_reading_a_period_prunes_partitions(spark, tmp_path):
    table = DatePartitionedTable(
        spark,
        str(tmp_path),
        "campaign_id string, report_date date",
        "report_date",
        grain="day",
    )
    table.append(
        frame(
            spark,
            "campaign_reports",
            [make_report("c", offset, 1, 1) for offset in range(5)],
        )
    )
    period_df = table.read(Period(day(1), day(2)))
    assert set(index_by_key(period_df, "report_date")) == {day(1), day(2)}
    assert "PartitionFilters: [isnotnull(day_start" in get_physical_plan(period_df)
    with pytest.raises(ValueError, match="partitioned by day_start"):
        replace(table, grain=None).append_new(period_df)


def test_failed_feed_records_error_status_without_blocking_other_feeds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "refresh_campaign_days", stop)
    feed_records = [
        make_feed_record(1, "campaigns", campaign_id="c"),
        make_feed_record(2, "products", asin="P"),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    summary_df = feeds.platform_feed_sync(
        spark,
        write_tables(tmp_path / "in", feed_records=feed_records),
        warehouse.folder,
    )
    assert summary_df.count() == 2 and warehouse.read("product_reports").count() == 1
    assert sorted(
        warehouse.loads.read().select("source_table", "status", "error").collect()
    ) == [
        ("campaign_reports", "error", "RuntimeError: stopped"),
        ("product_reports", "success", None),
    ]


# Synthetic strings that CSV readers often parse incorrectly.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "\n",
    "\r",
    "a\r\nb",
    "\ta ",
]
EDGE_CASE_STRINGS += ["#x", "\0", "﻿x", "😀"]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from(' a,"\\\n\r\té😀')), min_size=40, max_size=40))
def test_csv_round_trip_is_exact(spark, tmp_path_factory, texts):
    numbers = [None, 0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf]
    high_precision_fields = {
        "conversion_value": "-99999999999999.9999",
        "touch_timestamp": make_timestamp(1e-9 + 62 * 24 + 2.5),
    }
    rows = [
        {"touchpoint_id": text, "platform": text, **high_precision_fields}
        for text in (*EDGE_CASE_STRINGS, *texts)
    ]
    df = frame(
        spark,
        "touchpoints",
        [*rows, *({"attribution_weight": number} for number in numbers)],
    )
    folder = tmp_path_factory.mktemp("csv")
    (folder / "notes.txt").write_text("not part of the export")
    for _ in range(2):
        ResultStore(spark, str(folder)).save_csv("touchpoints.csv", df)
    assert_same_rows(read_csv(spark, f"{folder}/touchpoints.csv", df.schema), df)
    assert_same_rows(read_table(spark, str(folder), "touchpoints"), df)
    assert (folder / "notes.txt").exists()
