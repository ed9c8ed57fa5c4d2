"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from tillhouse.operators.lines import to_typed_lines
from tillhouse.operators.order_counts import REPORTING_DAY, customer_summary
from tillhouse.plans.audits import lineage, quality
from tillhouse.plans.customers import lifecycle, metrics
from tillhouse.plans.previews import layers
from tillhouse.plans.sales import products, revenue, shipping
from tillhouse.sources.tables import order_feed
from tillhouse.storage.table import Table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (layers.bronze_preview, 1),
        (layers.silver_preview, 1),
        (layers.quarantine_preview, 1),
        (layers.sales_preview, 1),
        (quality.column_completeness, 1),
        (quality.reject_counts_by_delivery, 1),
        (quality.layer_reconciliation, 4),
        (metrics.customer_order_metrics, 2),
        (lifecycle.customer_history, 2),
        (products.top_products_by_country, 4),
        (revenue.sales_rollup, 4),
        (shipping.shipping_performance, 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, odd_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, odd_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not re.search("SinglePartition|Python|Join|Cartesian", plan)


def test_max_date_scan_is_skipped_only_with_explicit_as_of_date(spark, odd_dir):
    lines_df = to_typed_lines(order_feed(spark, odd_dir))
    sc = spark.sparkContext
    for job_group, as_of in {"latest day": None, "fixed day": REPORTING_DAY}.items():
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        customer_summary(lines_df, as_of)
    sc.setLocalProperty("spark.jobGroup.id", None)
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    assert get_job_ids("latest day") and not get_job_ids("fixed day")


def test_order_counts_prune_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(metrics.customer_metrics_as_of(spark, odd_dir))
    assert (
        "ReadSchema: struct<order_id:string,order_date:string,customer_id:string>"
        in plan
    )


def test_batch_filters_are_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(lineage.new_rows_in_batch(spark, odd_dir))
    assert "EqualTo(batch_no,7)" in plan and "LessThan(batch_no,7)" in plan


def test_duplicates_are_dropped_before_shuffle(spark, odd_dir, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(layers.bronze_preview(spark, odd_dir)), re.MULTILINE
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_partition_and_incremental_reads_skip_unrelated_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"])
    first_commit = table.append(spark.range(1).selectExpr("id", "1 AS part"))
    table.append(spark.range(2).selectExpr("id", "2 AS part"))
    (unrelated_file,) = tmp_path.rglob("part=1/*.parquet")
    unrelated_file.write_text("made-up damage")
    assert (
        len(table.read(["2"]).collect())
        == len(table.read_since(first_commit.version).collect())
        == 2
    )
