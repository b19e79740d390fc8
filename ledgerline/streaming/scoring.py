"""Scoring tickets as they arrive, with Structured Streaming.

The compliance model is fitted once and saved with its inspector flags.  Scoring tickets are
read as a file stream with the declared schema; a ticket_id already seen is dropped by the
stream's de-duplication state (kept in the checkpoint, so it survives restarts); each
micro-batch gets the same 18 features and the model's probability, and is written by
``foreachBatch`` into a folder named by its batch id with ``overwrite``.  A batch replayed
after a failure therefore replaces its own output instead of adding rows, and the
checkpoint lets a stopped job resume where it left off.

The de-duplication state holds every ticket_id seen, partitioned by key across the state
store; for very large streams run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on disk, not heap.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.compliance import RAW_COLUMNS, ComplianceFit, fit_compliance_model, load_fit, save_fit
from ledgerline.plans.ticket_prep import KEY, SCORE
from ledgerline.session import output_root
from ledgerline.sources.schemas import TICKETS_SCORE


def score_stream(spark: SparkSession, fit: ComplianceFit, source: str, output: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the scoring stream from the Parquet files that ``source`` names (a folder, or a
    pattern of files and folders) into ``output``; returns the StreamingQuery."""
    reader = spark.readStream.schema(TICKETS_SCORE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(source).select(KEY, *RAW_COLUMNS).dropDuplicates([KEY])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fit.score(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (arrivals.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(KEY, "compliance")


def _stored_fit(spark: SparkSession, path: str) -> ComplianceFit | None:
    """The fitted model under ``path``, or None if it was never saved in full (its metrics come last)."""
    try:
        return load_fit(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def compliance_stream_scoring(spark: SparkSession, base: str, seed: int = 0, run: str | None = None) -> DataFrame:
    """Stream the scoring tickets through the compliance model, and return the scores written so far:
    one row per distinct ticket_id.

    ``run`` names the run; its model, checkpoint and scores stand in a folder of that name under the
    output root.  A run that was stopped goes on where it was when called again: it keeps its model, and
    scores only files and tickets that are new.  By default, one run belongs to each ``base`` and
    ``seed``.  A new name starts afresh, with a model fitted to the training tickets of the day.  Two
    calls of one run must not overlap.
    """
    name = run or hashlib.sha256(f"{base.rstrip('/')}:{seed}".encode()).hexdigest()[:16]
    folder = f"{output_root(spark)}/compliance_stream/{name}"
    if _stored_fit(spark, f"{folder}/model") is None:
        save_fit(spark, fit_compliance_model(spark, base, seed), f"{folder}/model")
    # A stream source can't be a single file, but a pattern can match one, or a folder of files.
    query = score_stream(spark, load_fit(spark, f"{folder}/model"), f"{base}/{SCORE}.parque[t]", f"{folder}/scores",
                         f"{folder}/checkpoint")
    query.awaitTermination()
    return read_scores(spark, f"{folder}/scores")
