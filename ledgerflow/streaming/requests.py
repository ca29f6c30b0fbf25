"""Scoring requests read as a stream.

Requests are parsed per row, then de-duplicated by request_id in the
stream's checkpointed state, so a resent copy adds nothing even across a
restart; no watermark is used, so late requests are always scored.  Each
micro-batch is scored with a model loaded once when the query starts and
written to separate accepted and rejected sinks, in folders keyed by batch
id so that replays overwrite themselves.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.requests import parse_requests
from ledgerflow.sources.tables import REQUESTS_SCHEMA, is_directory


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one table; `path` names a Parquet file or folder, read as a file stream."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def start_scoring(stream: DataFrame, model: PipelineModel, out_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Start the scoring query; outputs land in out_dir/{accepted,rejected}/batch_id=N."""
    from ledgerflow.plans.scoring_jobs import score_parsed

    parsed = parse_requests(stream).dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that parsing and the stream's state run once a batch.
        batch = batch.persist()
        scored = score_parsed(model, batch)
        for status in ("accepted", "rejected"):
            scored.where(F.col("status") == status).write.mode("overwrite").parquet(
                f"{out_dir}/{status}/batch_id={batch_id}")
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_output(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["request_id", "received_at", "status", "reason", "predicted_amount"]
    parts = [spark.read.parquet(f"{out_dir}/{s}").select(*cols) for s in ("accepted", "rejected")]
    return parts[0].unionByName(parts[1])
