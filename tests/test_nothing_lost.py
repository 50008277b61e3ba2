"""Input that must not vanish: stray cells, unnamed documents, quoted text, late lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightdesk.functions import strip_ws
from freightdesk.operators import archive, extraction, reports
from freightdesk.plans import enrich, jobs
from freightdesk.sources.sheets import read_csv_sheets

KEY = "message_id long, attachment_idx int"


# Replies made up for the test; each is broken in one way.
@pytest.mark.parametrize("reply", [
    '{"InvoiceNo":"A"},{"InvoiceNo":"B"}', '[{"InvoiceNo":"A"}, null]', "[null]", "[{'InvoiceNo':'A'}]",
    '[{"InvoiceNo":"A"}] trailing [x]', '[{"InvoiceNo":"A"} ]]', '[{"InvoiceNo":"A"}, 1]', "[]", "no json",
    '{"InvoiceNo":"A"}}', '[{"InvoiceNo":"A"}'])
def test_broken_replies_give_no_lines(spark, reply):
    df = spark.createDataFrame([(reply,)], "content string")
    assert df.select(F.explode(extraction.reply_lines(F.col("content")))).count() == 0


@pytest.mark.parametrize("reply, invoices", [
    ('{"InvoiceNo":"A"}', ["A"]), ('```json\n[{"InvoiceNo":"A"},{"InvoiceNo":7}]\n```', ["A", "7"])])
def test_whole_replies_give_their_lines(spark, reply, invoices):
    df = spark.createDataFrame([(reply,)], "content string")
    lines = df.select(F.explode(extraction.reply_lines(F.col("content"))).alias("l"))
    assert [r[0] for r in lines.select("l.InvoiceNo").collect()] == invoices


def test_cells_beyond_the_header_are_kept(spark, tmp_path):
    (tmp_path / "book").mkdir()
    (tmp_path / "book" / "0_list.csv").write_text("Client,Booking\nAcme,B1,HBL99\n")
    cells = read_csv_sheets(spark, str(tmp_path)).select("col_idx", "header", "value").collect()
    assert sorted(map(tuple, cells)) == [(0, "Client", "Acme"), (1, "Booking", "B1"), (2, "", "HBL99")]


def test_documents_without_a_name_stay_in_the_archive(spark):
    rows = spark.createDataFrame([(1, 0, "invoices", None), (2, 0, "invoices", "a.pdf"), (3, 0, "invoices", "a.pdf")],
                                 f"{KEY}, folder string, base_name string")
    got = archive.suffix_duplicate_names(rows).select("message_id", "target_name").collect()
    assert sorted(map(tuple, got)) == [(1, None), (2, "a.pdf"), (3, "a_1.pdf")]


def test_long_container_text_and_late_table_rows(spark):
    long = "40HQ " + "x" * (1 << 20)
    text = "\n".join(["note"] * 12_000 + [f"FREIGHT 2 X USD 10.00/{long} 20.00"])
    docs = spark.createDataFrame([(1, 0, text)], f"{KEY}, full_text string")
    row = extraction.split_charge_lines(docs).first()
    assert (row.line_no, row.container_type) == (0, long)
    text = "FEE | 1 | 5 | 20GP | 5 | USD\n" + "\n".join(["note"] * 12_000) + "\nFREIGHT 2 X USD 10.00/40HQ 20.00"
    docs = spark.createDataFrame([(1, 0, text)], f"{KEY}, full_text string")
    tags = spark.createDataFrame([(1, "OTHER")], "message_id long, supplier_type string")
    lines = extraction.label_lines(docs, tags).orderBy("line_idx").collect()
    assert [r["item"] for r in lines] == ["FEE", "FREIGHT"]


def test_odd_labels_and_charge_lines(spark):
    text = ("invoice no :\tA 1 \r\nInvoice Number: B2\nDATE\u2028Port of Loading:  \nPOL: Ningbo\n  Carrier\t: x: y\n"
            "FEE 1.5 X USD 1,250.00/ 20.00\n 2 X USD 10 20\nA  B 3 X USD 7.5/40 HQ  high 22.5\nNONE X USD 5 5\n"
            "C 1 X USD 5/40HQ\n")
    docs = spark.createDataFrame([(1, 0, text)], f"{KEY}, full_text string")
    got = extraction.split_charge_lines(docs).orderBy("line_no").collect()
    assert [(r.line_no, r["item"], float(r.quantity), float(r.unit_price), r.container_type, float(r.amount))
            for r in got] == [(0, "FEE", 1.5, 1250, "", 20), (1, "", 2, 10, None, 20), (2, "A  B", 3, 7.5, "40 HQ  high", 22.5)]
    tags = spark.createDataFrame([(1, "OTHER")], "message_id long, supplier_type string")
    row = extraction.label_lines(docs, tags).first()
    # The first label of a field counts, even without a value.
    assert (row.invoice_no, row.loading_port, row.carrier, row.invoice_date) == ("A 1", None, "x: y", None)


def test_time_follows_text_length(spark):
    """Long runs of blanks and characters, where a search from every position would take hours."""
    blanks = " " * (1 << 20)
    text = f"DATE: a{blanks}b\nFREIGHT{blanks}a 2 X USD 10.00/4{blanks}0 20.00\n{blanks}x\n" + "y" * (1 << 20)
    docs = spark.createDataFrame([(1, 0, text)], f"{KEY}, full_text string")
    tags = spark.createDataFrame([(1, "OTHER")], "message_id long, supplier_type string")
    row = extraction.label_lines(docs, tags).first()
    assert (row["item"], row.container_type, row.invoice_date) == (f"FREIGHT{blanks}a", f"4{blanks}0", f"a{blanks}b")
    assert spark.range(1).select(F.length(strip_ws(F.lit(f" x{blanks}x\u3000")))).first()[0] == len(blanks) + 2


def test_booking_report_can_be_written_as_a_table(spark, sf001, tmp_path):
    report = jobs.booking_report(spark, sf001)
    report.write.parquet(str(tmp_path / "report"))
    back = spark.read.parquet(str(tmp_path / "report"))
    assert back.columns == report.columns and len({c.lower() for c in back.columns}) == 41


def test_bill_text_with_quotes_survives_the_import_file(spark, tmp_path):
    text = 'say "40 ft", ok\nnext line'
    path = reports.write_csv(spark.createDataFrame([(text, "x")], "a string, b string"), str(tmp_path / "csv"))
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    assert [tuple(r) for r in back.collect()] == [(text, "x")]


def test_run_ids_made_of_digits_stay_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "00123", "2024-01-02")], "line_id long, run_id string, run_date string") \
        .withColumn("run_date", F.to_date("run_date"))
    enrich.write_runs(df, str(tmp_path / "runs"))
    assert spark.read.schema(df.schema).parquet(str(tmp_path / "runs")).first().run_id == "00123"
