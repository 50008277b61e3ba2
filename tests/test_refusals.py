"""Inputs the jobs must refuse, and the rows they set aside instead of dropping."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freightdesk.operators import rates
from freightdesk.plans import enrich, jobs, reporting
from freightdesk.sources.tables import SchemaMismatch, read_table

from .builders import cells, folder, ledger_row, write


def test_reviewed_ledger_refusals_and_quarantine(spark):
    path = folder()
    write(spark, path, "charge_ledger", [ledger_row(1, quantity="1.2.3"),
                                         ledger_row(2, quantity="2", booking_no="B1")])
    ledger = read_table(spark, path, "charge_ledger")
    quarantine = folder() + "/quarantine"
    flags = {r.line_id: (r.client_keys_ok, r.money_ok)
             for r in reporting.read_reviewed_ledger(ledger, quarantine).collect()}
    assert flags == {1: (False, False), 2: (True, True)}
    assert [r.line_id for r in spark.read.parquet(quarantine).collect()] == [1]
    with pytest.raises(reporting.UnusableLedger):
        reporting.read_reviewed_ledger(ledger.drop("amount"))
    with pytest.raises(reporting.UnusableLedger):
        reporting.read_reviewed_ledger(ledger.where("line_id < 0"))


def test_rate_card_without_roles_fails(spark):
    path = folder()
    write(spark, path, "rate_cells", cells("card.xlsx", 0, "Rates", ["Month", "Remark"],
                                           [["202501", "x"]]))
    with pytest.raises(rates.MissingRateColumn):
        rates.rate_layout(read_table(spark, path, "rate_cells"))


def test_enrichment_checks_its_columns(spark):
    path = folder()
    write(spark, path, "charge_ledger", [ledger_row(1)])
    ledger = read_table(spark, path, "charge_ledger")
    with pytest.raises(enrich.MissingColumns):
        enrich.enrich(ledger.drop("hbl"), ledger, None)
    with pytest.raises(enrich.MissingColumns):
        enrich.enrich(ledger.drop("etd"), None, ledger)
    off = enrich.enrich(ledger, None, None).collect()[0]
    assert off.client_name is None and off.rate_status is None


def test_cluster_session_needs_a_shared_checkpoint_folder():
    """Off a local master, a missing spark.checkpoint.dir is an error, never a local
    temporary folder. The session below is a stand-in made up for the test."""
    from types import SimpleNamespace

    from freightdesk.session import NoSharedFolder, checkpoint_root

    context = SimpleNamespace(master="spark://cluster:7077", getCheckpointDir=lambda: None,
                              setCheckpointDir=lambda path: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                              sparkContext=context)
    with pytest.raises(NoSharedFolder):
        checkpoint_root(session)


@pytest.mark.parametrize("place", ["0", "5", "9"])
def test_one_differing_mail_file_is_refused(spark, tmp_path, place):
    path = tmp_path / "mail_messages.parquet"
    row = pa.Table.from_pylist([{"message_id": 1, "attachments": [{"filename": "a.pdf", "payload": b"x"}]}], pa.schema(
        [("message_id", pa.int64()), ("received_at", pa.timestamp("us")), *((n, pa.string()) for n in (
            "mailbox", "sender", "subject", "text", "html")),
         ("attachments", pa.list_(pa.struct([("filename", pa.string()), ("payload", pa.binary())])))]))
    path.mkdir()
    for name in "0123456789":
        pq.write_table(row, path / f"{name}.parquet")
    assert jobs.read_mail_archive(spark, str(tmp_path)).count() == 1
    for other in (row.drop(["html"]), row.set_column(0, "message_id", row["message_id"].cast(pa.int32()))):
        pq.write_table(other, path / f"{place}.parquet")
        with pytest.raises(SchemaMismatch, match="html|message_id"):
            jobs.read_mail_archive(spark, str(tmp_path))
