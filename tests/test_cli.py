"""The command line lists the jobs and runs one by name."""

from __future__ import annotations

import contextlib
import io

from feeledger import __main__ as cli


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in out.getvalue().splitlines()}
    assert {"dashboard_summary", "report_top_sales", "build_ledger", "stream_balances"} <= names
    assert "Tables" not in names


def test_run_writes_the_result(spark, data_dir, scratch):
    out_dir = f"{scratch}/top"
    assert cli.main(["report_top_sales", f"{data_dir}/sf0.001", "--param", "k=2", "--out", out_dir]) == 0
    rows = spark.read.parquet(out_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2]


def test_parameters_are_typed():
    assert cli._value("7") == 7
    assert str(cli._value("2025-01-31")) == "2025-01-31"
    assert cli._value("DS") == "DS"


def test_reports_read_a_built_ledger(spark, data_dir, scratch):
    from feeledger.plans import catalogue, jobs

    root = f"{data_dir}/sf0.001"
    jobs.build_ledger(spark, root, out_dir=f"{scratch}/ledger")
    for name in ["dashboard_summary", "branch_balances", "report_top_sales", "overpaid_sales"]:
        job = getattr(catalogue, name)
        built = sorted(job(spark, root, ledger_dir=f"{scratch}/ledger").collect())
        assert built == sorted(job(spark, root).collect())
