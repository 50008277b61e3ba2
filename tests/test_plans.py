"""Physical plan checks: the disjunctive and interval joins never become nested loops,
Python runs only where no built-in exists, and scans read only the columns they use."""

from __future__ import annotations

import pytest

from freightdesk.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PAIRS = ["match_clients", "match_rates", "client_match_stats", "shipment_link_groups",
            "duplicate_charge_lines", "unpriced_lanes", "payables_schedule", "index_booking_rows"]


@pytest.mark.parametrize("name", NO_PAIRS)
def test_no_nested_loop_or_cartesian(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "NestedLoop" not in p and "Cartesian" not in p


JVM_ONLY = ["match_clients", "match_rates", "payables_schedule", "booking_report",
            "accounting_bills", "parse_extraction_replies", "classify_documents"]


@pytest.mark.parametrize("name", [n for n in JVM_ONLY if n != "classify_documents"])
def test_no_python_in_ledger_jobs(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in p and "MapInPandas" not in p


def test_python_only_decodes(spark, sf001):
    p = plan(jobs.classify_documents(spark, sf001))
    assert p.count("ArrowEvalPython") == 1


def test_scans_are_pruned(spark, sf001):
    p = plan(jobs.standardize_carriers(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,carrier:string>" in p
    rates = plan(jobs.match_rates(spark, sf001))
    assert "amount" not in rates and "file_name" not in rates
