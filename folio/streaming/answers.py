"""The answer log as a stream: per document version, the answer that counts.

Records delivered twice are recognised by their ``answer_id`` across
micro-batches, so they never change a count. The ids seen and the running
aggregates live in the stream checkpoint, so a restart neither loses nor
repeats records. Grouping by version spreads the busiest path over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def answer_state_stream(answers_stream: DataFrame) -> DataFrame:
    """Per ``(document_id, file_md5)``: calls, failures and the latest successful answer so far."""
    worked = F.col("error").isNull()
    latest = F.max(F.when(worked, F.struct("answered_at", "answer_id")))
    return (answers_stream.select("document_id", "file_md5", "answer_id", "answered_at", "error")
            .dropDuplicates(["answer_id"]).groupBy("document_id", "file_md5")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("attempts"), F.count_if(~worked).alias("failures"))
            .where("latest IS NOT NULL")
            .select("document_id", "file_md5", "latest.answer_id", "latest.answered_at", "attempts", "failures"))


def start_answer_stream(answers_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's updated versions to ``batch_id=N`` folders (replay-safe overwrite)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/answers/batch_id={batch_id}")

    return (answer_state_stream(answers_stream).writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def answers_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current row per version: the one written by the latest batch."""
    rows = spark.read.parquet(f"{out_dir}/answers")
    keep = ["answer_id", "answered_at", "attempts", "failures"]
    latest = rows.groupBy("document_id", "file_md5").agg(
        F.max_by(F.struct(*keep), F.col("batch_id")).alias("v"))
    return latest.select("document_id", "file_md5", "v.*")
