"""Continuous ingest of landed API pulls into the archive.

The landing folder is read as a file stream.  Each micro-batch goes through
the same validated, window-replacing load as a batch job
(``plans.ingest.apply_pulls``): responses are triaged and runs checked before
anything is written, and the archive's ledger makes the result independent
of micro-batch boundaries: overlapping pulls in one batch, pulls arriving out
of order or days late, and identical copies all end in the rows a single load
of every pull would give.  No watermark is used, because backfills may be
weeks old and must never be dropped.

Spark's checkpoint records which files were consumed; the ledger records
which pulls were applied, so a micro-batch replayed after a crash re-applies
nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgetally import session
from edgetally.plans.ingest import apply_pulls
from edgetally.schema import PULLS_SCHEMA


def _stable_id(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def pull_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pulls as a stream, read with their declared schema in file arrival order."""
    reader = spark.readStream.schema(PULLS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ingest_stream(
    spark: SparkSession,
    landing: str,
    archive_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into the archive at ``archive_path``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls at ``processing_time`` until stopped.
    """
    session.configure(spark)
    landed = f"{archive_path.rstrip('/')}/_staging/stream-{_stable_id(checkpoint)}"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches are planned in the stream's own session, where adaptive
        # execution is off.  Landing the batch once and loading it from the outer
        # session keeps the load's joins adaptive.
        folder = f"{landed}/batch={batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        apply_pulls(spark, archive_path, spark.read.schema(PULLS_SCHEMA).parquet(folder))
        session.remove_own(spark, folder)

    writer = (
        pull_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest-{_stable_id(archive_path)}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
