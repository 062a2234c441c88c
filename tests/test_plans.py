"""Physical plans have the shape the scale design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from feeledger.plans import catalogue


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_date_filter_reaches_the_scan(spark, root):
    text = plan(catalogue.sales_in_period(spark, root))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01), LessThanOrEqual(date,2027-12-31)]" in text


def test_unused_columns_are_not_read(spark, root):
    text = plan(catalogue.report_total_gross(spark, root))
    assert "ReadSchema: struct<gross_sales:decimal(12,2)>" in text


def test_balance_free_report_skips_payments(spark, root):
    text = plan(catalogue.report_sales_with_branch(spark, root))
    assert "payment_splits" not in text


def test_top_k_without_global_sort(spark, root):
    text = plan(catalogue.report_top_sales(spark, root))
    assert "TakeOrderedAndProject" in text


def test_top_k_per_branch_limits_before_the_shuffle(spark, root):
    text = plan(catalogue.top_pending_by_branch(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def tree(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def test_payments_are_aggregated_before_the_join(spark, root):
    lines = tree(catalogue.branch_method_mix(spark, root))
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_sum" in line and i > join)
    scan = next(i for i, line in enumerate(lines) if "payment_splits" in line and i > partial)
    assert join < partial < scan


def test_one_users_scope_is_a_filter_not_a_join(spark, root):
    lines = tree(catalogue.dashboard_summary(spark, root))
    assert not any("Join" in line and "sees_all" in line for line in lines)
    assert any("Subquery" in line for line in lines)


def test_super_admin_pairs_need_no_join(spark, root):
    lines = tree(catalogue.visible_sales(spark, root))
    assert any("Generate explode" in line for line in lines)
    assert not any("Join" in line and "sees_all" in line for line in lines)


@pytest.mark.parametrize(
    "name",
    ["dashboard_summary", "dashboard_filter_grid", "visible_sales", "payment_running_balance", "column_violations",
     "validate_sales", "double_entry_payments", "branch_balances"],
)
def test_no_python_in_plans(spark, root, name):
    text = plan(getattr(catalogue, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"
