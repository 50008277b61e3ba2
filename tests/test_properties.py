"""Properties of the matching and report operators on the landed test tables: row counts
are kept, outcome classes add up, and results do not depend on how inputs are split."""

from __future__ import annotations

import pytest

from freightdesk.operators import matching, ports, reports
from freightdesk.plans import enrich
from freightdesk.sources.tables import read_table

from .compare import rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_grain_operators_keep_row_count(spark, request, folder):
    path = request.getfixturevalue(folder)
    ledger = read_table(spark, path, "charge_ledger")
    n = ledger.count()
    cells = read_table(spark, path, "booking_cells")
    rates = read_table(spark, path, "rate_cells")
    names = ports.load_port_dictionary(read_table(spark, path, "port_names"))
    clients = enrich.client_matches(ledger, cells)
    assert clients.count() == n
    assert enrich.rate_matches(ledger, rates).count() == n
    assert ports.attach_port_codes(ledger, names).count() == n
    assert reports.booking_report(ledger, clients).count() == n
    assert reports.accounting_bills(ledger).count() == n
    stats = matching.client_match_stats(clients).first()
    assert stats.unmatched + stats.single + stats.multiple == stats.total == n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ledger = read_table(spark, sf001, "charge_ledger")
    cells = read_table(spark, sf001, "booking_cells")
    rates = read_table(spark, sf001, "rate_cells")
    one = (ledger.coalesce(1), cells.coalesce(1), rates.coalesce(1))
    many = (ledger.repartition(23), cells.repartition(17), rates.repartition(11))

    def run(led, bc, rc):
        return (rows(tuple(r) for r in enrich.client_matches(led, bc).collect()),
                rows(tuple(r) for r in enrich.rate_matches(led, rc).collect()))

    assert run(*one) == run(*many)
