"""Checkpointed intake of newly landed mail as a stream.

Repeated landings of a message are dropped by Structured Streaming's own de-duplication
on the message id: the ids seen so far are the query's state, partitioned by id across
the shuffle partitions and saved with each checkpoint, so each micro-batch costs what
it brings, not what the table already holds. Each batch writes its rows to its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure replaces
its own output and a restart from the checkpoint adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.documents import is_pdf_name, supplier_type
from ..sources.tables import MAIL_MESSAGES, stream_location

INTAKE_SCHEMA = ("message_id bigint, received_at timestamp_ntz, supplier_type string, "
                 "n_attachments int, n_pdf int")


def intake_rows(messages: DataFrame) -> DataFrame:
    """Supplier type and attachment counts per message row."""
    names = F.col("attachments.filename")
    return messages.select(
        "message_id", "received_at", supplier_type("subject", "text").alias("supplier_type"),
        F.coalesce(F.size(names), F.lit(0)).cast("int").alias("n_attachments"),
        F.size(F.filter(names, is_pdf_name)).cast("int").alias("n_pdf"))


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    try:
        return (spark.read.schema(INTAKE_SCHEMA).parquet(table)
                .select("message_id", "received_at", "supplier_type", "n_attachments", "n_pdf"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has been written yet: the intake is empty.
        return spark.createDataFrame([], INTAKE_SCHEMA)


def run_intake_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every mail file landed under ``source`` and return the intake table.

    ``source`` is a folder that receives Parquet files, or a single Parquet file.
    """
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(MAIL_MESSAGES)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = intake_rows(reader.parquet(folder).dropDuplicates(["message_id"]))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    query = (rows.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_table(spark, table)
