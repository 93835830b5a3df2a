"""Physical plans: pruned scans, pushed filters, map-only log parsing, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tally.operators import audit as audit_ops
from tally.operators import logs as log_ops
from tally.operators import purchases as purchase_ops
from tally.operators import summaries
from tally.plans import audit, logs, purchases, requests, text
from tally.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_distinct_members_scan_reads_one_column(spark, data_root):
    plan = plan_text(purchases.count_members(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<member_id:string>" in plan


def test_segment_equalities_reach_the_scan(spark, data_root):
    plan = plan_text(purchases.segment_rows(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(gender,Female)" in plan and "EqualTo(country,CA)" in plan and "EqualTo(zone,zone7)" in plan


@pytest.mark.parametrize(
    "parser",
    [log_ops.log_scan, log_ops.cpu_runs, log_ops.carry_forward, log_ops.network_speeds, log_ops.oltp_runs,
     log_ops.read_throughput, log_ops.stress_metrics, log_ops.disk_metrics, log_ops.write_throughput,
     log_ops.sort_measurements, log_ops.number_runs, log_ops.ping_rtts, summaries.log_measurements],
)
def test_log_parsing_never_shuffles(spark, data_root, parser):
    plan = plan_text(parser(read_table(spark, f"{data_root}/sf0.001", "log_files")))
    assert "Exchange" not in plan


READ_ONLY_QUERIES = [
    purchases.count_members, purchases.count_current_vips, purchases.top_countries, purchases.vip_lapsed_members,
    purchases.genders_per_member, purchases.most_expensive_purchase, audit.validate_rows, audit.conform_purchases,
    audit.rule_failure_counts, requests.route_requests, logs.cpu_host_ranking, logs.log_scan, logs.rank_hosts,
    text.space_token_count, text.top_words,
]


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_no_python_evaluation(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "InPandas" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", [purchases.count_current_vips, purchases.vip_lapsed_members])
def test_latest_status_is_combined_before_the_shuffle_without_a_sort(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "partial_max(" in plan and "HashAggregate" in plan
    assert "SortAggregate" not in plan and "Sort [" not in plan


def test_latest_row_keeps_one_candidate_per_member_before_the_shuffle(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "purchase_rows")
    assert "partial_max_by" in plan_text(purchase_ops.latest_per_member(rows))


def test_repeated_rows_are_grouped_by_one_short_value(spark, data_root):
    plan = plan_text(purchases.duplicate_purchase_groups(spark, f"{data_root}/sf0.001"))
    assert set(re.findall(r"Keys \[(\d+)\]", plan)) == {"1"}
    assert "repartition" in plan.lower()


def test_only_newest_rows_are_sorted_for_the_member_table(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "purchase_rows")
    plan = plan_text(purchase_ops.latest_per_member(rows))
    assert plan.index("partial_max_by") > plan.index("LeftSemi") > 0
    assert "partial_max(" in plan


def test_only_lines_with_an_example_are_sorted_for_column_patterns(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "purchase_rows")
    counts = plan_text(audit_ops.pattern_counts(rows))
    assert "HashAggregate" in counts and "Sort" not in counts
    plan = plan_text(audit.column_patterns(spark, f"{data_root}/sf0.001"))
    assert plan.index("partial_first") > plan.index("BroadcastHashJoin LeftSemi") > 0
