"""Enrichment and routing: typed fields, confidence and the review decision.

The catalog (one row per path) is joined once to the latest successful
answer of each document version on ``(document_id, file_md5)``.  Both sides
have at most one row per key, so the join is skew-free; insights use the
same join as a left join so unprocessed documents keep their row.

The answers are pluggable: any DataFrame with ``document_id, file_md5,
labels, response`` (for example from a user's own model run over the parsed
text) can replace the recorded answer log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import fields, paths
from folio.operators import answers as ans
from folio.operators import parse

ENRICHED_COLUMNS = [
    "document_id", "document_type", "priority_level", "business_category", "total_amount",
    "currency", "document_date", "vendor_territory", "confidence_score", "enriched_at",
]

INSIGHT_COLUMNS = [
    "document_id", "insight_id", "document_type", "priority_level", "business_category",
    "total_amount", "currency", "document_date", "vendor_territory",
    "overall_confidence_score", "requires_manual_review", "manual_review_reason",
    "insight_created_at",
]


def typed_answers(answer_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Answer columns, typed once per answer before the join (prefix ``a_``), and those named in ``keep``.

    The tables below also take these rows as their answers, so that answers
    stored in this form are not typed again for each table.
    """
    if "a_document_id" in answer_rows.columns:
        return answer_rows
    a = answer_rows.select(
        F.col("document_id").alias("a_document_id"), F.col("file_md5").alias("a_file_md5"),
        F.col("labels").alias("a_labels"), F.col("response").alias("a_response"),
        (F.col("answer_id") if "answer_id" in answer_rows.columns else F.lit(None).cast("bigint")).alias("a_answer_id"),
        F.lit(True).alias("answered"), *[c for c in keep if c in answer_rows.columns])
    return fields.with_typed_answers(a, "a_response", "a_").drop("a_response")


def _with_answers(docs: DataFrame, answer_rows: DataFrame, how: str, keep: tuple[str, ...] = ()) -> DataFrame:
    a = typed_answers(answer_rows, keep)
    cond = ((F.col("document_id") == F.col("a_document_id"))
            & (F.col("file_md5") == F.col("a_file_md5")) & F.col("has_text"))
    j = docs.join(a, cond, how)
    return (j.withColumn("enriched", F.coalesce(F.col("answered"), F.lit(False)))
            .withColumn("resolved_type", fields.resolved_type(F.col("a_labels"), F.col("document_type"))))


def enriched_table(docs: DataFrame, answer_rows: DataFrame) -> DataFrame:
    """Enriched rows for documents with text and an answer, raw answers kept nested."""
    j = _with_answers(docs, answer_rows, "inner")
    return j.select(
        "document_id",
        F.col("resolved_type").alias("document_type"),
        *[F.col("a_" + n).alias(n) for n in fields.ANSWER_FIELDS],
        F.col("a_confidence").alias("confidence_score"),
        F.col("upload_date").alias("enriched_at"),
        F.struct(F.col("a_raw").alias("response")).alias("enrichment_details"),
        F.col("a_labels").alias("labels"),
        F.col("a_answer_id").alias("answer_id"),
    )


def enrich_documents(listing: DataFrame, answer_log: DataFrame) -> DataFrame:
    docs = parse.documents(listing, with_text=False, with_pages=False)
    return enriched_table(docs, ans.latest_answers(answer_log)).select(*ENRICHED_COLUMNS)


def insights_table(docs: DataFrame, answer_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One insight row per catalog row with typed fields, the review decision and the columns ``keep`` of either side."""
    j = _with_answers(docs, answer_rows, "left", keep)
    enriched = F.col("enriched")
    out = j.select(
        "document_id",
        paths.insight_id(F.col("document_id")).alias("insight_id"),
        F.coalesce(F.when(enriched, F.col("resolved_type")), F.col("document_type")).alias("document_type"),
        *[F.when(enriched, F.col("a_" + n)).alias(n) for n in fields.ANSWER_FIELDS],
        F.when(enriched, F.col("a_confidence")).alias("overall_confidence_score"),
        F.col("upload_date").alias("insight_created_at"),
        enriched, F.col("has_text"),
        F.col("original_language"), F.col("page_count"), F.col("metadata").alias("catalog_metadata"), *keep,
    )
    reason = fields.review_reason(F.col("enriched"), F.col("overall_confidence_score"), F.col("total_amount"))
    return (out.withColumn("manual_review_reason", reason)
            .withColumn("requires_manual_review", F.col("manual_review_reason").isNotNull())
            .withColumn("metadata", F.struct(
                "priority_level", "business_category",
                F.col("original_language").alias("source_language"),
                F.lit(parse.EXTRACTION_MODE).alias("extraction_mode"),
                "page_count", "catalog_metadata")))


def document_insights(listing: DataFrame, answer_log: DataFrame) -> DataFrame:
    docs = parse.documents(listing, with_text=False, with_pages=False)
    return insights_table(docs, ans.latest_answers(answer_log)).select(*INSIGHT_COLUMNS)


def field_cast_failures(listing: DataFrame, answer_log: DataFrame) -> DataFrame:
    """Per answer field: how often it was answered and how often it could be typed."""
    docs = parse.documents(listing, with_text=False, with_pages=False)
    j = _with_answers(docs, ans.latest_answers(answer_log), "inner")
    aggs = []
    for name in fields.ANSWER_FIELDS:
        present = F.col("a_raw")[name].isNotNull()
        ok = present if name == "currency" else F.col("a_" + name).isNotNull()
        aggs += [F.count_if(present).alias(f"{name}__present"), F.count_if(ok).alias(f"{name}__typed")]
    wide = j.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"{n}__present").alias("present"),
                 F.col(f"{n}__typed").alias("typed")) for n in fields.ANSWER_FIELDS]))
    return (wide.select(stacked.alias("s")).select("s.*")
            .withColumn("failed", F.col("present") - F.col("typed")))


# Reference SQL (DuckDB).
def _raw_sql(name: str) -> str:
    path = f"'$.response.{name}'"
    return (f"CASE WHEN ok THEN CASE WHEN coalesce(json_type(response, {path}), 'NULL') <> 'NULL' "
            f"THEN json_extract_string(response, {path}) END END")


_RAW_COLUMNS_SQL = ",\n       ".join(f"{_raw_sql(n)} AS raw_{n}" for n in fields.ANSWER_FIELDS)
_PRESENT_SQL = " + ".join(f"(raw_{n} IS NOT NULL)::INT" for n in fields.ANSWER_FIELDS)

ANSWERED_DOCUMENTS_SQL = f"""
WITH docs AS ({parse.DOCUMENTS_SQL}),
la AS ({ans.LATEST_ANSWERS_SQL}),
j AS (SELECT docs.*, la.labels, la.response, la.document_id IS NOT NULL AS enriched,
             coalesce(CASE WHEN json_valid(la.response)
                           THEN json_type(la.response, '$.response') = 'OBJECT' END, false) AS ok
      FROM docs LEFT JOIN la
        ON docs.document_id = la.document_id AND docs.file_md5 = la.file_md5
       AND docs.parse_error IS NULL),
r AS (SELECT *,
       {_RAW_COLUMNS_SQL}
      FROM j)
SELECT *,
       CASE WHEN enriched THEN
         CASE WHEN len(labels) > 0 THEN labels[1] ELSE document_type END END AS resolved_type,
       CASE WHEN enriched THEN CAST(round(({_PRESENT_SQL}) / 6.0, 2) AS DECIMAL(3,2)) END AS confidence,
       CASE WHEN regexp_full_match(raw_total_amount, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(raw_total_amount AS DECIMAL(18,2)) END AS amount,
       CASE WHEN enriched THEN coalesce(raw_currency, 'USD') END AS currency,
       CASE WHEN regexp_full_match(raw_document_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(raw_document_date, '%Y-%m-%d') AS DATE) END AS document_date
FROM r
"""

ENRICH_DOCUMENTS_SQL = f"""
SELECT document_id, resolved_type AS document_type, raw_priority_level AS priority_level,
       raw_business_category AS business_category, amount AS total_amount, currency,
       document_date, raw_vendor_territory AS vendor_territory,
       confidence AS confidence_score, upload_date AS enriched_at
FROM ({ANSWERED_DOCUMENTS_SQL})
WHERE enriched
"""

DOCUMENT_INSIGHTS_SQL = f"""
WITH a AS ({ANSWERED_DOCUMENTS_SQL}),
b AS (SELECT *, CASE WHEN NOT enriched THEN 'Missing classification'
                     WHEN confidence IS NULL THEN 'Missing confidence score'
                     WHEN confidence < 0.80 THEN 'Low confidence score'
                     WHEN amount > 100000 THEN 'High value document' END AS reason
      FROM a)
SELECT document_id, 'INS_' || document_id AS insight_id,
       coalesce(resolved_type, document_type) AS document_type,
       raw_priority_level AS priority_level, raw_business_category AS business_category,
       amount AS total_amount, currency, document_date, raw_vendor_territory AS vendor_territory,
       confidence AS overall_confidence_score, reason IS NOT NULL AS requires_manual_review,
       reason AS manual_review_reason, upload_date AS insight_created_at
FROM b
"""

FIELD_CAST_FAILURES_SQL = f"""
WITH e AS (SELECT * FROM ({ANSWERED_DOCUMENTS_SQL}) WHERE enriched),
s AS (
  SELECT 'priority_level' AS field, count(raw_priority_level) AS present, count(raw_priority_level) AS typed FROM e
  UNION ALL SELECT 'business_category', count(raw_business_category), count(raw_business_category) FROM e
  UNION ALL SELECT 'total_amount', count(raw_total_amount), count(amount) FROM e
  UNION ALL SELECT 'currency', count(raw_currency), count(raw_currency) FROM e
  UNION ALL SELECT 'document_date', count(raw_document_date), count(document_date) FROM e
  UNION ALL SELECT 'vendor_territory', count(raw_vendor_territory), count(raw_vendor_territory) FROM e)
SELECT field, present, typed, present - typed AS failed FROM s
"""
