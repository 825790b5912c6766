"""The service's answer log: retries, failures and duplicated log records.

Log records may repeat (same ``answer_id``, identical row).  All counts are
over distinct ``answer_id``; the log is first reduced to one row per
``answer_id`` with its number of copies, then grouped per document version
``(document_id, file_md5)``.  Versions spread the overwritten hot path
across many keys, so no grouping here is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import fields
from folio.operators.parse import DOCUMENTS_SQL


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One row per answer_id with ``copies`` = number of log records."""
    cols = [c for c in answers.columns if c != "answer_id"]
    return (answers.groupBy("answer_id")
            .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")))


def distinct_answers_by_version(answers: DataFrame) -> DataFrame:
    """``distinct_answers`` laid out by version: one shuffle on (document_id, file_md5).

    Copies of a record share its version, so deduplicating inside each
    version's partition needs no second exchange, and the per-version
    aggregate that follows reuses the same partitioning.
    """
    cols = [c for c in answers.columns if c not in ("answer_id", "document_id", "file_md5")]
    return (answers.repartition("document_id", "file_md5")
            .groupBy("document_id", "file_md5", "answer_id")
            .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")))


def latest_answers(answers: DataFrame) -> DataFrame:
    """Per version with a successful call: its latest successful answer and call counts."""
    d = distinct_answers_by_version(answers)
    ok = F.col("error").isNull()
    best = F.max_by(
        F.when(ok, F.struct("answer_id", "answered_at", "labels", "response")),
        F.when(ok, F.struct("answered_at", "answer_id")))
    g = (d.groupBy("document_id", "file_md5")
         .agg(best.alias("best"),
              F.count(F.lit(1)).alias("attempts"),
              F.count_if(~ok).alias("failures")))
    return g.where(F.col("best").isNotNull()).select(
        "document_id", "file_md5", "best.answer_id", "best.answered_at", "best.labels",
        "best.response", "attempts", "failures")


def counting_answers(answers: DataFrame) -> DataFrame:
    """``document_id, file_md5, answer_id``: which answer counts for each version, without its contents."""
    return (answers.where("error IS NULL").groupBy("document_id", "file_md5")
            .agg(F.max(F.struct("answered_at", "answer_id")).alias("_last"))
            .select("document_id", "file_md5", "_last.answer_id"))


def changed_answers(docs: DataFrame, enriched: DataFrame, answers: DataFrame) -> DataFrame:
    """``document_id`` of each document whose counting answer is not the one in the stored ``enriched`` rows.

    ``docs`` needs ``document_id, file_md5, has_text``. Late answers, later
    retries and answers that went away all count.
    """
    now = docs.where("has_text").select("document_id", "file_md5").join(counting_answers(answers), ["document_id", "file_md5"])
    both = now.select("document_id", "answer_id").join(
        enriched.select("document_id", F.col("answer_id").alias("_stored")), "document_id", "full")
    return both.where(~F.col("answer_id").eqNullSafe(F.col("_stored"))).select("document_id")


def answer_validation(answers: DataFrame) -> DataFrame:
    """Problem records: failed calls, repeated records, unparseable bodies, missing labels."""
    d = distinct_answers(answers)
    failed = F.col("error").isNotNull()
    first_copy = (F.when(~fields.has_response_object(F.col("response")), F.lit("unparseable response"))
                  .when(F.col("labels").isNull(), F.lit("no labels")))
    problems = F.when(failed, F.array(F.struct(F.lit("failed call").alias("reason"),
                                               F.col("copies").alias("copies")))).otherwise(
        F.filter(F.array(
            F.struct(F.when(F.col("copies") > 1, F.lit("duplicate record")).alias("reason"),
                     (F.col("copies") - 1).alias("copies")),
            F.struct(first_copy.alias("reason"), F.lit(1).cast("bigint").alias("copies"))),
            lambda s: s["reason"].isNotNull()))
    return (d.select("answer_id", F.explode(problems).alias("p"))
            .select("answer_id", "p.reason", "p.copies"))


def usable_answers(answers: DataFrame) -> DataFrame:
    """One copy of every record that is not a failed call (input for enrichment)."""
    return distinct_answers(answers).where(F.col("error").isNull()).drop("copies")


def model_call_stats(answers: DataFrame) -> DataFrame:
    """Monthly calls, failures, repeated records, versions and unparseable answers."""
    d = distinct_answers(answers).withColumn(
        "month", F.trunc(F.col("answered_at").cast("date"), "month"))
    failed = F.col("error").isNotNull()
    return (d.groupBy("month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_records"),
        F.count_distinct("document_id", "file_md5").alias("versions"),
        F.count_if(~failed & ~fields.has_response_object(F.col("response"))).alias("unparseable")))


# Reference SQL (DuckDB).
DISTINCT_ANSWERS_SQL = """
SELECT answer_id, any_value(document_id) AS document_id, any_value(file_md5) AS file_md5,
       any_value(answered_at) AS answered_at, any_value(labels) AS labels,
       any_value(response) AS response, any_value(error) AS error, count(*) AS copies
FROM model_answers GROUP BY answer_id
"""

LATEST_ANSWERS_SQL = f"""
WITH d AS ({DISTINCT_ANSWERS_SQL}),
g AS (SELECT document_id, file_md5, count(*) AS attempts,
             count(*) FILTER (WHERE error IS NOT NULL) AS failures
      FROM d GROUP BY document_id, file_md5),
b AS (SELECT * FROM d WHERE error IS NULL
      QUALIFY row_number() OVER (PARTITION BY document_id, file_md5
                                 ORDER BY answered_at DESC, answer_id DESC) = 1)
SELECT b.document_id, b.file_md5, b.answer_id, b.answered_at, b.labels, b.response,
       g.attempts, g.failures
FROM b JOIN g USING (document_id, file_md5)
"""

RESPONSE_OBJECT_SQL = ("coalesce(CASE WHEN json_valid(response) "
                       "THEN json_type(response, '$.response') = 'OBJECT' END, false)")

MODEL_CALL_STATS_SQL = f"""
WITH d AS ({DISTINCT_ANSWERS_SQL})
SELECT CAST(date_trunc('month', answered_at) AS DATE) AS month,
       count(*) AS calls,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_records,
       count(DISTINCT (document_id, file_md5)) AS versions,
       count(*) FILTER (WHERE error IS NULL AND NOT {RESPONSE_OBJECT_SQL}) AS unparseable
FROM d GROUP BY 1
"""

ANSWER_VALIDATION_SQL = f"""
WITH d AS ({DISTINCT_ANSWERS_SQL})
SELECT answer_id, 'failed call' AS reason, copies FROM d WHERE error IS NOT NULL
UNION ALL
SELECT answer_id, 'duplicate record', copies - 1 FROM d WHERE error IS NULL AND copies > 1
UNION ALL
SELECT answer_id, CASE WHEN NOT {RESPONSE_OBJECT_SQL} THEN 'unparseable response' ELSE 'no labels' END, 1
FROM d WHERE error IS NULL AND (NOT {RESPONSE_OBJECT_SQL} OR labels IS NULL)
"""


def version_answer_summary(answers: DataFrame) -> DataFrame:
    """Per version: attempts, successes and whether its latest successful answer is usable."""
    d = distinct_answers_by_version(answers)
    ok = F.col("error").isNull()
    latest = F.max_by(F.when(ok, F.col("response")), F.when(ok, F.struct("answered_at", "answer_id")))
    return (d.groupBy("document_id", "file_md5")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                 latest.alias("latest_response"))
            .withColumn("usable", (F.col("successes") > 0)
                        & fields.has_response_object(F.col("latest_response"))))


def documents_to_reprocess(docs: DataFrame, answers: DataFrame) -> DataFrame:
    """Documents with text whose current version has no usable answer, with the reason."""
    s = version_answer_summary(answers)
    j = (docs.where(F.col("has_text")).select("document_id", "file_md5")
         .join(s, ["document_id", "file_md5"], "left")
         .where(~F.coalesce(F.col("usable"), F.lit(False))))
    reason = (F.when(F.col("attempts").isNull(), F.lit("never answered"))
              .when(F.col("successes") == 0, F.lit("only failures"))
              .otherwise(F.lit("unparseable answer")))
    return j.select("document_id", "file_md5", reason.alias("reason"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))


DOCUMENTS_TO_REPROCESS_SQL = f"""
WITH docs AS ({DOCUMENTS_SQL}),
d AS ({DISTINCT_ANSWERS_SQL}),
s AS (SELECT document_id, file_md5, count(*) AS attempts,
             count(*) FILTER (WHERE error IS NULL) AS successes FROM d GROUP BY ALL),
la AS ({LATEST_ANSWERS_SQL})
SELECT docs.document_id, docs.file_md5,
       CASE WHEN s.attempts IS NULL THEN 'never answered' WHEN s.successes = 0 THEN 'only failures'
            ELSE 'unparseable answer' END AS reason,
       coalesce(s.attempts, 0) AS attempts
FROM docs LEFT JOIN s USING (document_id, file_md5) LEFT JOIN la USING (document_id, file_md5)
WHERE docs.parse_error IS NULL
  AND NOT coalesce(CASE WHEN json_valid(la.response)
                        THEN json_type(la.response, '$.response') = 'OBJECT' END, false)
"""


def quarantine_answers(answers: DataFrame, path: str) -> DataFrame:
    """Write problem records (reason, copies, full row) to ``path``; return one copy of each usable record."""
    problems = answer_validation(answers)
    d = distinct_answers(answers).drop("copies").withColumnRenamed("answer_id", "_id")
    problems.join(d, problems["answer_id"].eqNullSafe(d["_id"])).drop("_id").write.mode("errorifexists").parquet(path)
    return usable_answers(answers)


def write_reprocess_list(to_reprocess: DataFrame, path: str) -> DataFrame:
    """Store the versions to send to the model again; returns the stored list."""
    to_reprocess.write.mode("errorifexists").parquet(path)
    return to_reprocess.sparkSession.read.parquet(path)
