"""Continuous processing of folder listings into the document tables.

Listings arrive as a stream.  Each micro-batch (``foreachBatch``):

1. reads the current catalog state from batches before it,
2. takes each PDF path's latest listing in the batch and keeps paths whose
   listing is newer than their state (new paths, overwrites, restored
   copies with an older modified time -- the latest *listing* wins),
3. recomputes the derived rows of paths whose size, modified time or
   checksum changed, and
4. writes catalog rows, derived rows and the list of changed documents into
   a ``batch_id=N`` folder of each table, replacing that folder.

The current version of a table is read by taking, per document, the rows of
the last batch that changed it; a changed document without a row there
(for example a new version without text) has left that table.  Because a
batch only reads batches before it and overwrites its own folder, replaying
a batch after a failure changes nothing, and the stream checkpoint makes a
restart resume after the last committed batch.  No watermark is used:
files that arrive long after their modified time are processed like any
other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators import answers as ans
from folio.operators import catalog as cat
from folio.operators import enrich, parse, text
from folio.plans import metrics, refresh
from folio.session import path_exists
from folio.sources.folder import changed_files, folder_files, read_files

DERIVED = ["parsed", "translated", "enriched", "insights"]


def _batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def current_catalog(spark: SparkSession, out_dir: str, before: int | None = None,
                    only: DataFrame | None = None) -> DataFrame | None:
    """Latest catalog rows, or those of the paths ``only (file_path)``."""
    rows = _batches(spark, f"{out_dir}/catalog", before)
    if rows is None:
        return None
    if only is not None:
        rows = rows_about(only, rows, "file_path").join(only, "file_path", "left_semi")
    keep = [c for c in rows.columns if c not in ("file_path",)]
    latest = rows.groupBy("file_path").agg(
        F.max_by(F.struct(*keep), F.struct("listed_at", "batch_id")).alias("v"))
    return latest.select("file_path", "v.*").drop("batch_id")


def current_table(spark: SparkSession, out_dir: str, name: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``name`` from the last batch that changed each document."""
    if name == "catalog":
        return current_catalog(spark, out_dir, before)
    changes = _batches(spark, f"{out_dir}/_changes", before)
    rows = _batches(spark, f"{out_dir}/{name}", before)
    if changes is None or rows is None:
        return None
    last = changes.groupBy("document_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["document_id", "batch_id"], "left_semi").drop("batch_id")


def current_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: current_table(spark, out_dir, name) for name in refresh.TABLES}


def rows_about(keys: DataFrame, rows: DataFrame, *columns: str, max_sent: int = 2_000_000) -> DataFrame:
    """The ``rows`` whose ``columns`` are among ``keys``, picked where they lie if there are few keys.

    Up to ``max_sent`` hashes of keys (8 bytes each) are sent to all tasks, so
    that a batch does not shuffle all rows. Rows with another key may share a
    hash; joins on the key leave them out.
    """
    hashes = keys.select(F.xxhash64(*columns).alias("_key")).distinct()
    if hashes.count() > max_sent:
        return rows.join(keys, list(columns), "left_semi")
    return (rows.withColumn("_key", F.xxhash64(*columns))
            .join(F.broadcast(hashes), "_key", "left_semi").drop("_key"))


def answers_about(ids: DataFrame, answer_log: DataFrame, max_sent: int = 2_000_000) -> DataFrame:
    """The log's rows about the documents ``ids (document_id)``; see :func:`rows_about`."""
    return rows_about(ids, answer_log, "document_id", max_sent=max_sent)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, answer_log: DataFrame, translator) -> None:
    """Bring all tables up to date with ``batch``; of earlier state and answers, only those of its documents are used."""
    spark = batch.sparkSession
    pdf = cat.pdf_rows(batch)
    cat.latest_per_path(pdf, cat.LISTING_VALUES).write.mode("overwrite").parquet(f"{out_dir}/_listed/batch_id={batch_id}")
    fresh = spark.read.parquet(f"{out_dir}/_listed/batch_id={batch_id}")
    state = current_catalog(spark, out_dir, before=batch_id, only=fresh.select(F.col("relative_path").alias("file_path")))
    if state is None:
        advanced = fresh.withColumn("_changed", F.lit(True))
    else:
        s = state.select(F.col("file_path").alias("relative_path"), F.col("listed_at").alias("s_listed_at"),
                         F.col("file_size_bytes").alias("s_size"), F.col("upload_date").alias("s_lm"),
                         F.col("file_md5").alias("s_md5"))
        j = fresh.join(s, "relative_path", "left")
        same = (F.col("size").eqNullSafe(F.col("s_size")) & F.col("last_modified").eqNullSafe(F.col("s_lm"))
                & F.col("md5").eqNullSafe(F.col("s_md5")) & F.col("s_listed_at").isNotNull())
        advanced = (j.where(F.col("s_listed_at").isNull() | (F.col("listed_at") > F.col("s_listed_at")))
                    .withColumn("_changed", ~same))
    advanced = advanced.select("relative_path", "size", "last_modified", "md5", "listed_at", "_changed")
    advanced.write.mode("overwrite").parquet(f"{out_dir}/_advanced/batch_id={batch_id}")
    advanced = spark.read.parquet(f"{out_dir}/_advanced/batch_id={batch_id}")
    (cat.catalog_from_latest(advanced).select(*refresh.CATALOG_TABLE_COLUMNS)
     .write.mode("overwrite").parquet(f"{out_dir}/catalog/batch_id={batch_id}"))
    changed = advanced.where("_changed").select("relative_path", "listed_at")
    (changed.select(cat.paths.document_id(F.col("relative_path")).alias("document_id"))
     .write.mode("overwrite").parquet(f"{out_dir}/_changes/batch_id={batch_id}"))
    rows = rows_about(changed, pdf, "relative_path", "listed_at")
    docs = (parse.documents(rows, with_text=True)
            .join(changed.select(F.col("relative_path").alias("file_path")), "file_path", "left_semi"))
    # The other tables are derived from the stored texts and answers, so neither is worked out again for each.
    parsed, answers = f"{out_dir}/parsed/batch_id={batch_id}", f"{out_dir}/_answers/batch_id={batch_id}"
    parse.parsed_table(docs).write.mode("overwrite").parquet(parsed)
    ids = spark.read.parquet(f"{out_dir}/_changes/batch_id={batch_id}")
    (enrich.typed_answers(ans.latest_answers(answers_about(ids, answer_log)))
     .write.mode("overwrite").parquet(answers))
    tables = refresh.derive_tables(parse.documents_from_parsed_table(spark.read.parquet(parsed)),
                                   spark.read.parquet(answers), translator, include_parsed=False)
    for name in DERIVED[1:]:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")


def start_document_stream(listing_stream: DataFrame, answer_log: DataFrame, glossary: DataFrame, out_dir: str,
                          checkpoint_dir: str, trigger: dict | None = None,
                          after_batch=None) -> StreamingQuery:
    """Start the stream; ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: available now)."""
    translator = text.glossary_translator(glossary)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out_dir, answer_log, translator)
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    writer = (listing_stream.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def refresh_from_folder(spark: SparkSession, folder: str, answer_log: DataFrame, glossary: DataFrame,
                        out_dir: str) -> int:
    """Process all files of ``folder`` that are new or differ in size or modified time; returns the batch number.

    Run it on a schedule where files are overwritten. A run that failed is
    repeated by the next one under the same number.
    """
    done = _batches(spark, f"{out_dir}/{DERIVED[-1]}")  # the table that a batch writes last
    last = None if done is None else done.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    files = folder_files(spark, folder)
    state = current_catalog(spark, out_dir, before=batch_id)
    if state is not None:
        known = state.select(F.col("file_path").alias("relative_path"), F.col("file_size_bytes").alias("size"),
                             F.col("upload_date").alias("last_modified"))
        files = changed_files(files, known)
    found = f"{out_dir}/_found-{uuid.uuid4().hex[:12]}"
    read_files(cat.pdf_rows(files), folder).write.parquet(found)
    process_batch(spark.read.parquet(found), batch_id, out_dir, answer_log, text.glossary_translator(glossary))
    return batch_id


STREAM_INSIGHT_COLUMNS = [
    "document_id", "insight_id", "document_type", "total_amount", "currency", "document_date",
    "vendor_territory", "overall_confidence_score", "requires_manual_review", "manual_review_reason",
    "insight_created_at",
]

STREAM_METRIC_COLUMNS = [
    "catalog_documents", "enriched_documents", "insight_documents", "completion_percentage",
    "avg_overall_confidence", "documents_needing_review", "manual_review_percentage",
    "total_value_processed_usd", "pipeline_health_status",
]


def insights_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_table(spark, out_dir, "insights").select(*STREAM_INSIGHT_COLUMNS)


# --- review alerts ------------------------------------------------------------

ALERT_COLUMNS = ["document_id", "file_md5", "first_listed", "document_type", "total_amount",
                 "manual_review_reason"]


def version_documents(listing: DataFrame) -> DataFrame:
    """One row per (path, md5) version with its own parse outcome, judged from its first listing."""
    decoded = cat.pdf_rows(listing).withColumn("_p", parse.utf8_decode(F.col("content")))
    first = (decoded.groupBy("relative_path", "md5")
             .agg(F.min_by(F.struct("size", "last_modified", F.col("_p.parse_error").alias("parse_error"),
                                    parse.page_count(F.col("_p.text")).alias("page_count")),
                           F.col("listed_at")).alias("v"),
                  F.min("listed_at").alias("listed_at")))
    flat = first.select("relative_path", "md5", "listed_at", "v.*")
    return (cat.catalog_from_latest(flat, extra=["parse_error", "page_count"])
            .withColumn("has_text", F.col("parse_error").isNull()))


def _same_version(a: DataFrame, b: DataFrame):
    """Join condition on document and version; a file without a checksum is one version."""
    return (a["document_id"] == b["document_id"]) & a["file_md5"].eqNullSafe(b["file_md5"])


def review_alerts(listing: DataFrame, answer_rows: DataFrame) -> DataFrame:
    """Alerts for every version needing review (batch form of the alert stream)."""
    docs = version_documents(listing)
    judged = enrich.insights_table(docs, answer_rows).select(
        "document_id", F.col("catalog_metadata.file_md5").alias("file_md5"), "document_type", "total_amount",
        "manual_review_reason")
    first = docs.select("document_id", "file_md5", F.col("listed_at").alias("first_listed"))
    return (judged.where(F.col("manual_review_reason").isNotNull())
            .join(first, _same_version(judged, first))
            .select(*[judged[c] if c in judged.columns else first[c] for c in ALERT_COLUMNS]))


def _answers_for(listing: DataFrame, answer_log: DataFrame) -> DataFrame:
    """The answers that count, of the documents in ``listing`` only."""
    ids = cat.pdf_rows(listing).select(cat.paths.document_id(F.col("relative_path")).alias("document_id")).distinct()
    return ans.latest_answers(answers_about(ids, answer_log))


def start_alert_stream(listing_stream: DataFrame, answer_log: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Emit each version's alert once; a later-arriving earlier listing only corrects first_listed."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = review_alerts(batch, _answers_for(batch, answer_log))
        seen = _batches(spark, f"{out_dir}/alerts", before=batch_id)
        if seen is not None:
            known = seen.groupBy("document_id", "file_md5").agg(F.min("first_listed").alias("_known"))
            new = (new.join(known, _same_version(new, known), "left")
                   .where(F.col("_known").isNull() | (F.col("first_listed") < F.col("_known")))
                   .select(*[new[c] for c in ALERT_COLUMNS]))
        new.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")

    return (listing_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True})).start())


def alerts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/alerts")
    keep = [c for c in ALERT_COLUMNS if c not in ("document_id", "file_md5")]
    latest = rows.groupBy("document_id", "file_md5").agg(
        F.min_by(F.struct(*keep), F.col("first_listed")).alias("v"))
    return latest.select("document_id", "file_md5", "v.*").select(*ALERT_COLUMNS)


# --- metrics -------------------------------------------------------------------

def _figures(spark: SparkSession, out_dir: str, only: Column) -> DataFrame:
    """What the rows of the batches ``only`` add to the totals; an unchanged document listed again adds nothing."""
    folders = {name: name for name in refresh.TABLES} | {"catalog": "_changes"}
    tables = {name: spark.read.parquet(f"{out_dir}/{folder}").where(only) for name, folder in folders.items()}
    return metrics.stage_figures(**tables, keep=("document_id", "batch_id"))


def _former_figures(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """What the rows that the batch replaced had added to the totals."""
    changed = spark.read.parquet(f"{out_dir}/_changes/batch_id={batch_id}")
    earlier = rows_about(changed, _batches(spark, f"{out_dir}/_changes", batch_id), "document_id")
    (earlier.join(changed, "document_id", "left_semi").groupBy("document_id").agg(F.max("batch_id").alias("batch_id"))
     .write.mode("overwrite").parquet(f"{out_dir}/_replaced/of={batch_id}"))
    replaced = spark.read.parquet(f"{out_dir}/_replaced/of={batch_id}")
    return (rows_about(replaced, _figures(spark, out_dir, F.col("batch_id") < batch_id), "document_id", "batch_id")
            .join(replaced, ["document_id", "batch_id"], "left_semi"))


def metrics_after_batch(out_dir: str, as_of):
    """A per-batch hook writing the metrics row over the current tables.

    Totals are carried from batch to batch: what changed documents add now is
    added, and what they had added before is taken away. The tables are read
    whole only if the batch before left no totals, as after :func:`compact`,
    or if the row with a latest time was replaced by an older one.
    """
    def write(spark: SparkSession, batch_id: int) -> None:
        before, after = (f"{out_dir}/_totals/batch_id={n}" for n in (batch_id - 1, batch_id))
        recount = not path_exists(spark, before)
        if not recount:
            (metrics.replace_figures(spark.read.parquet(before), _figures(spark, out_dir, F.col("batch_id") == batch_id),
                                     _former_figures(spark, out_dir, batch_id))
             .write.mode("overwrite").parquet(after))
            recount = spark.read.parquet(after).first()["recount"]
        if recount:
            (metrics.total_figures(metrics.stage_figures(**current_tables(spark, out_dir)))
             .write.mode("overwrite").parquet(after))
        (metrics.metrics_row(spark.read.parquet(after), as_of)
         .write.mode("overwrite").parquet(f"{out_dir}/_metrics/batch_id={batch_id}"))
    return write


def metrics_view(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/_metrics")
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").select(*STREAM_METRIC_COLUMNS)


def compact(spark: SparkSession, out_dir: str, new_dir: str) -> None:
    """Rewrite the current view of every table as batch 0 of ``new_dir``.

    Restart the stream with the same checkpoint and ``new_dir`` as its
    output: later batches have higher ids, so they still win over batch 0,
    and reads no longer scan the old per-batch folders.
    """
    tables = current_tables(spark, out_dir)
    for name, df in tables.items():
        df.withColumn("batch_id", F.lit(0)).write.mode("errorifexists").partitionBy("batch_id").parquet(
            f"{new_dir}/{name}")
    ids = tables["catalog"].select("document_id", F.lit(0).alias("batch_id"))
    ids.write.mode("errorifexists").partitionBy("batch_id").parquet(f"{new_dir}/_changes")
