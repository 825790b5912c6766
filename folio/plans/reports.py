"""Dashboard and analyst reports over the catalog, parsed, enriched and insight tables.

All inputs are DataFrames shaped like the stored tables, so the same reports
run over freshly computed plans or over published tables.  Aggregates run in
Spark; only their (small) results leave it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import fields
from folio.operators.catalog import CATALOG_REFRESH_SQL
from folio.operators.enrich import DOCUMENT_INSIGHTS_SQL, ENRICH_DOCUMENTS_SQL
from folio.operators.parse import PARSE_DOCUMENTS_SQL
from folio.plans.ordering import number_rows, top_k

DEFAULT_TYPES = ["INVOICE", "ROYALTY_STATEMENT", "CONTRACT"]
DEFAULT_PRIORITIES = ["HIGH", "MEDIUM", "LOW"]
BUSINESS_TYPES = ["INVOICE", "ROYALTY_STATEMENT", "CONTRACT"]
# Review backlog age bands: (name, greatest age in whole days); older is "over 90".
AGE_BANDS = [("0-7", 7), ("8-30", 30), ("31-90", 90)]


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def normalized_name(c: Column) -> Column:
    """Trimmed, inner white space runs made one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


# --- insight reports -------------------------------------------------------

def review_reason_summary(insights: DataFrame) -> DataFrame:
    return (insights.groupBy("document_type", "manual_review_reason")
            .agg(F.count(F.lit(1)).alias("documents"), _sum_or_zero(F.col("total_amount")).alias("amount")))


def confidence_bin(s: Column, step: str = "0.05") -> Column:
    """Start of a score's fixed-width bin, computed exactly in decimal; 1.00 falls in the last bin."""
    width = F.lit(Decimal(step)).cast("decimal(3,2)")
    ratio = s / width
    raw_bin = F.floor(ratio)
    on_edge = (s == F.lit(Decimal("1.00"))) & (ratio == raw_bin) & (raw_bin > 0)
    return (F.when(on_edge, raw_bin - 1).otherwise(raw_bin) * width).cast("decimal(3,2)")


def confidence_histogram(insights: DataFrame, step: str = "0.05") -> DataFrame:
    """Documents per confidence bin."""
    score = F.col("overall_confidence_score")
    return (insights.where(score.isNotNull()).groupBy(confidence_bin(score, step).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("documents")))


def confidence_bands(insights: DataFrame) -> DataFrame:
    """Exactly five rows: Excellent, Good, Fair, Low and None, zero counts included."""
    spark = insights.sparkSession
    names = [b for b, _ in fields.CONFIDENCE_BANDS] + ["Low", "None"]
    bands = spark.createDataFrame([(n,) for n in names], "band string")
    counts = (insights.groupBy(fields.confidence_band(F.col("overall_confidence_score")).alias("band"))
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.count_if(F.col("requires_manual_review")).alias("flagged")))
    return (bands.join(counts, "band", "left")
            .select("band", F.coalesce("documents", F.lit(0)).alias("documents"),
                    F.coalesce("flagged", F.lit(0)).alias("flagged")))


def top_vendors(insights: DataFrame, k: int = 10) -> DataFrame:
    g = (insights.where(F.col("document_type") == "INVOICE").groupBy("vendor_territory")
         .agg(F.count(F.lit(1)).alias("invoices"),
              F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
              F.avg(F.col("overall_confidence_score").cast("double")).alias("avg_confidence")))
    return top_k(g, [F.col("total_amount").desc_nulls_last(), F.col("vendor_territory").asc_nulls_last()], k)


def value_by_type(insights: DataFrame) -> DataFrame:
    return insights.groupBy("document_type").agg(_sum_or_zero(F.col("total_amount")).alias("total_amount"))


def documents_by_priority(insights: DataFrame) -> DataFrame:
    return (insights.where(F.col("priority_level").isNotNull())
            .groupBy("priority_level").agg(F.count(F.lit(1)).alias("documents")))


FILTER_COLUMNS = [
    "document_id", "document_type", "priority_level", "business_category", "total_amount",
    "currency", "document_date", "vendor_territory", "overall_confidence_score",
    "requires_manual_review", "manual_review_reason", "insight_created_at",
]


def insights_filter(insights: DataFrame, types=tuple(DEFAULT_TYPES), priorities=tuple(DEFAULT_PRIORITIES),
                    review_only: bool = False, date_from: dt.date | None = None,
                    date_to: dt.date | None = None) -> DataFrame:
    """The dashboard search; an empty list means no filter on that column."""
    cond = F.lit(True)
    if types:
        cond = cond & F.col("document_type").isin(list(types))
    if priorities:
        cond = cond & F.col("priority_level").isin(list(priorities))
    if review_only:
        cond = cond & F.col("requires_manual_review")
    day = F.col("insight_created_at").cast("date")
    if date_from is not None:
        cond = cond & (day >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (day <= F.lit(date_to))
    return insights.where(F.coalesce(cond, F.lit(False))).select(*FILTER_COLUMNS)


RECENT_COLUMNS = ["document_id", "document_type", "priority_level", "total_amount", "vendor_territory",
                  "overall_confidence_score", "requires_manual_review", "insight_created_at"]


def recent_insights(insights: DataFrame, k: int = 1000, **filters) -> DataFrame:
    rows = insights_filter(insights, **filters).select(*RECENT_COLUMNS)
    return top_k(rows, [F.col("insight_created_at").desc(), F.col("document_id").asc()], k)


def dashboard_charts(insights: DataFrame, k: int = 1000, step: str = "0.05") -> DataFrame:
    """Value by type, count by priority and confidence bins over the newest k filtered rows."""
    def entry(chart: str, label: Column, value: Column) -> Column:
        return F.struct(F.lit(chart).alias("chart"), label.alias("label"), value.cast("decimal(18,2)").alias("value"))

    entries = F.array(
        entry("value_by_type", F.col("document_type"), F.coalesce("total_amount", F.lit(0))),
        entry("by_priority", F.col("priority_level"), F.lit(1)),
        entry("confidence_bins", confidence_bin(F.col("overall_confidence_score"), step).cast("string"), F.lit(1)))
    return (recent_insights(insights, k).select(F.inline(entries))
            .where((F.col("chart") == "value_by_type") | F.col("label").isNotNull())
            .groupBy("chart", "label").agg(F.sum("value").cast("decimal(38,2)").alias("value")))


def review_queue(insights: DataFrame, k: int = 50) -> DataFrame:
    """Flagged rows, HIGH then MEDIUM then the rest, least confident first."""
    urgency = (F.when(F.col("priority_level") == "HIGH", F.lit(0))
               .when(F.col("priority_level") == "MEDIUM", F.lit(1)).otherwise(F.lit(2)))
    rows = insights.where(F.col("requires_manual_review")).select(
        "document_id", "document_type", "vendor_territory", "total_amount", "priority_level",
        "overall_confidence_score", "manual_review_reason", "insight_created_at",
        urgency.alias("_urgency"))
    out = top_k(rows, [F.col("_urgency").asc(), F.col("overall_confidence_score").asc_nulls_last(),
                       F.col("document_id").asc()], k)
    return out.drop("_urgency")


def top_documents(insights: DataFrame, k: int = 100) -> DataFrame:
    rows = insights.select("document_id", "document_type", "vendor_territory", "total_amount", "currency",
                           "overall_confidence_score", "requires_manual_review")
    return top_k(rows, [F.col("total_amount").desc_nulls_last(), F.col("document_id").asc()], k)


def high_value_invoices(insights: DataFrame, floor: int | str = 50000) -> DataFrame:
    """Every flagged invoice above the floor, largest first (no limit)."""
    rows = insights.where((F.col("document_type") == "INVOICE") & F.col("requires_manual_review")
                          & (F.col("total_amount") > F.lit(Decimal(str(floor))))).select(
        "document_id", "vendor_territory", "total_amount", "currency", "document_date",
        "manual_review_reason")
    return number_rows(rows, [F.col("total_amount").desc(), F.col("document_id").asc()])


def currency_totals(insights: DataFrame) -> DataFrame:
    return (insights.where(F.col("total_amount").isNotNull()).groupBy("currency", "document_type")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
                 F.max("total_amount").alias("max_amount")))


def vendor_spend_monthly(insights: DataFrame) -> DataFrame:
    rows = insights.where((F.col("document_type") == "INVOICE") & F.col("total_amount").isNotNull()
                          & F.col("document_date").isNotNull() & F.col("vendor_territory").isNotNull())
    return (rows.groupBy(normalized_name(F.col("vendor_territory")).alias("vendor"),
                         F.trunc("document_date", "month").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast("decimal(38,2)").alias("spend")))


def review_backlog_aging(insights: DataFrame, as_of) -> DataFrame:
    at = F.lit(as_of).cast("timestamp_ntz")
    created = F.col("insight_created_at")
    age = F.floor(F.timestamp_diff("SECOND", created, at) / F.lit(86400))
    band = F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("over 90")
    rows = insights.where(F.col("requires_manual_review") & (created <= at))
    return (rows.groupBy("manual_review_reason", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("documents"), F.min(created).alias("oldest")))


def amount_quantiles(insights: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per type; mergeable sketches, so no group is collected."""
    g = (insights.where(F.col("total_amount").isNotNull()).groupBy("document_type")
         .agg(F.percentile_approx("total_amount", list(quantiles), accuracy).alias("amounts"),
              F.count(F.lit(1)).alias("documents")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (g.select("document_type", "documents", F.arrays_zip(qs.alias("q"), F.col("amounts").alias("amount")).alias("z"))
            .select("document_type", F.explode("z").alias("z"), "documents")
            .select("document_type", F.col("z.q").alias("q"),
                    F.col("z.amount").cast("decimal(18,2)").alias("amount"), "documents"))


def distinct_vendors_approx(insights: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = insights.where(F.col("vendor_territory").isNotNull() & F.col("document_date").isNotNull())
    return (rows.groupBy("document_type", F.trunc("document_date", "month").alias("month"))
            .agg(F.approx_count_distinct(normalized_name(F.col("vendor_territory")), rsd).alias("vendors"),
                 F.count(F.lit(1)).alias("documents")))


def misfiled_documents(catalog_rows: DataFrame, insights: DataFrame) -> DataFrame:
    c = catalog_rows.select("document_id", "file_path", F.col("document_type").alias("path_type"))
    i = insights.select("document_id", F.col("document_type").alias("resolved_type"))
    return (c.join(i, "document_id").where(~F.col("path_type").eqNullSafe(F.col("resolved_type")))
            .select("document_id", "file_path", "path_type", "resolved_type"))


def insight_stats(insights: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return insights.agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(F.col("overall_confidence_score").cast("double")).alias("avg_confidence"),
        F.count_if(F.col("requires_manual_review")).alias("needing_review"),
        *[_sum_or_zero(F.when(F.col("document_type") == t, amount)).alias(n)
          for t, n in zip(BUSINESS_TYPES, ["invoice_value", "royalty_value", "contract_value"])],
        F.max("insight_created_at").alias("latest_insight"))


# --- catalog, parsed and enriched reports ----------------------------------

def documents_by_language(catalog_rows: DataFrame) -> DataFrame:
    g = catalog_rows.groupBy("original_language").agg(F.count(F.lit(1)).alias("documents"))
    # One row per recognised language code, so the numbered set is bounded.
    order = [F.col("documents").desc(), F.col("original_language").asc()]
    return g.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "original_language", "documents")


def recent_uploads(catalog_rows: DataFrame, k: int = 10) -> DataFrame:
    rows = catalog_rows.select("document_id", "file_name", "document_type", "original_language",
                               "file_size_bytes", "upload_date")
    return top_k(rows, [F.col("upload_date").desc(), F.col("document_id").asc()], k)


def corpus_summary(catalog_rows: DataFrame) -> DataFrame:
    """Totals overall, by type and by language in one grouping-sets pass."""
    g = catalog_rows.groupingSets(
        [[], ["document_type"], ["original_language"]], "document_type", "original_language"
    ).agg(F.count(F.lit(1)).alias("documents"), F.grouping_id().alias("_gid"))
    dim = (F.when(F.col("_gid") == 3, F.lit("all"))
           .when(F.col("_gid") == 1, F.lit("document_type")).otherwise(F.lit("original_language")))
    value = (F.when(F.col("_gid") == 3, F.lit("all"))
             .when(F.col("_gid") == 1, F.col("document_type")).otherwise(F.col("original_language")))
    return g.select(dim.alias("dimension"), value.alias("value"), "documents")


def parsed_text_check(parsed: DataFrame, n: int = 5) -> DataFrame:
    rows = parsed.select("document_id", "file_path",
                         F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("text_length"),
                         F.substring("text", 1, 100).alias("preview"))
    return top_k(rows, [F.col("document_id").asc()], n)


def recent_parses(parsed: DataFrame, k: int = 10) -> DataFrame:
    rows = parsed.select("document_id", "file_path", "extraction_mode", "page_count",
                         F.substring("text", 1, 200).alias("preview"), "processed_at")
    return top_k(rows, [F.col("processed_at").desc(), F.col("document_id").asc()], k)


def enrichment_preview(enriched: DataFrame, n: int = 10) -> DataFrame:
    rows = enriched.select("document_id", "document_type", "priority_level", "business_category",
                           "total_amount", "currency", "document_date", "vendor_territory", "confidence_score")
    return top_k(rows, [F.col("document_id").asc()], n)


def document_trace(flagged: DataFrame) -> DataFrame:
    """A document's row in each stage, from insight rows with their ``enriched`` flag.

    Every catalogued document has a parsed and an insight row; only answered ones have an enriched row.
    """
    score = F.col("overall_confidence_score")

    def stage(name: str, confidence: Column) -> Column:
        return F.struct(F.lit(name).alias("stage"), confidence.cast("decimal(3,2)").alias("confidence"))

    stages = F.array(stage("Catalog", F.lit(None)), stage("Parsed", F.lit(None)), stage("Enriched", score),
                     stage("Insights", score))
    return (flagged.select("document_id", "enriched", F.inline(stages))
            .where((F.col("stage") != "Enriched") | F.col("enriched")).select("stage", "document_id", "confidence"))


# Reference SQL (DuckDB), stated over the insight, catalog, parsed and
# enriched reference queries.

_I = f"({DOCUMENT_INSIGHTS_SQL})"

REVIEW_REASON_SUMMARY_SQL = f"""
SELECT document_type, manual_review_reason, count(*) AS documents,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS amount
FROM {_I} GROUP BY ALL
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN overall_confidence_score = 1.00 THEN 19 ELSE floor(overall_confidence_score / 0.05) END
            * 0.05 AS DECIMAL(3,2)) AS bin_start, count(*) AS documents
FROM {_I} WHERE overall_confidence_score IS NOT NULL GROUP BY 1
"""

CONFIDENCE_BANDS_SQL = f"""
WITH b AS (SELECT CASE WHEN overall_confidence_score IS NULL THEN 'None'
                       WHEN overall_confidence_score >= 0.90 THEN 'Excellent'
                       WHEN overall_confidence_score >= 0.85 THEN 'Good'
                       WHEN overall_confidence_score >= 0.80 THEN 'Fair' ELSE 'Low' END AS band,
                  requires_manual_review FROM {_I})
SELECT n.band, count(b.band) AS documents, count(*) FILTER (WHERE b.requires_manual_review) AS flagged
FROM (VALUES ('Excellent'), ('Good'), ('Fair'), ('Low'), ('None')) n(band) LEFT JOIN b USING (band)
GROUP BY n.band
"""

TOP_VENDORS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, vendor_territory ASC NULLS LAST) AS position, *
FROM (SELECT vendor_territory, count(*) AS invoices, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
             avg(overall_confidence_score::DOUBLE) AS avg_confidence
      FROM {_I} WHERE document_type = 'INVOICE' GROUP BY vendor_territory)
ORDER BY position LIMIT 10
"""

VALUE_BY_TYPE_SQL = f"""
SELECT document_type, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM {_I} GROUP BY ALL
"""

DOCUMENTS_BY_PRIORITY_SQL = f"""
SELECT priority_level, count(*) AS documents FROM {_I} WHERE priority_level IS NOT NULL GROUP BY ALL
"""

INSIGHTS_FILTER_SQL = f"""
SELECT document_id, document_type, priority_level, business_category, total_amount, currency,
       document_date, vendor_territory, overall_confidence_score, requires_manual_review,
       manual_review_reason, insight_created_at
FROM {_I}
WHERE document_type IN ('INVOICE', 'ROYALTY_STATEMENT', 'CONTRACT') AND priority_level IN ('HIGH', 'MEDIUM', 'LOW')
"""

RECENT_INSIGHTS_SQL = f"""
SELECT row_number() OVER (ORDER BY insight_created_at DESC, document_id) AS position,
       document_id, document_type, priority_level, total_amount, vendor_territory,
       overall_confidence_score, requires_manual_review, insight_created_at
FROM ({INSIGHTS_FILTER_SQL}) ORDER BY position LIMIT 1000
"""

DASHBOARD_CHARTS_SQL = f"""
WITH r AS ({RECENT_INSIGHTS_SQL})
SELECT 'value_by_type' AS chart, document_type AS label,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS value FROM r GROUP BY document_type
UNION ALL
SELECT 'by_priority', priority_level, CAST(count(*) AS DECIMAL(38,2)) FROM r
WHERE priority_level IS NOT NULL GROUP BY priority_level
UNION ALL
SELECT 'confidence_bins',
       printf('%.2f', CAST(CASE WHEN overall_confidence_score = 1.00 THEN 19
                               ELSE floor(overall_confidence_score / 0.05) END * 0.05 AS DECIMAL(3,2))),
       CAST(count(*) AS DECIMAL(38,2))
FROM r WHERE overall_confidence_score IS NOT NULL GROUP BY 2
"""

REVIEW_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE priority_level WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END,
                                   overall_confidence_score ASC NULLS LAST, document_id) AS position,
       document_id, document_type, vendor_territory, total_amount, priority_level,
       overall_confidence_score, manual_review_reason, insight_created_at
FROM {_I} WHERE requires_manual_review ORDER BY position LIMIT 50
"""

TOP_DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, document_id) AS position,
       document_id, document_type, vendor_territory, total_amount, currency,
       overall_confidence_score, requires_manual_review
FROM {_I} ORDER BY position LIMIT 100
"""

HIGH_VALUE_INVOICES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_amount DESC, document_id) AS position,
       document_id, vendor_territory, total_amount, currency, document_date, manual_review_reason
FROM {_I}
WHERE document_type = 'INVOICE' AND requires_manual_review AND total_amount > 50000
"""

CURRENCY_TOTALS_SQL = f"""
SELECT currency, document_type, count(*) AS documents, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       max(total_amount) AS max_amount
FROM {_I} WHERE total_amount IS NOT NULL GROUP BY ALL
"""

VENDOR_SPEND_MONTHLY_SQL = f"""
SELECT lower(trim(regexp_replace(vendor_territory, '\\s+', ' ', 'g'))) AS vendor,
       CAST(date_trunc('month', document_date) AS DATE) AS month, currency,
       count(*) AS invoices, CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend
FROM {_I}
WHERE document_type = 'INVOICE' AND total_amount IS NOT NULL AND document_date IS NOT NULL
  AND vendor_territory IS NOT NULL
GROUP BY ALL
"""

REVIEW_BACKLOG_AGING_SQL = f"""
WITH a AS (SELECT *, floor(epoch(TIMESTAMP '2026-07-01 00:00:00' - insight_created_at) / 86400) AS age
           FROM {_I} WHERE requires_manual_review AND insight_created_at <= TIMESTAMP '2026-07-01 00:00:00')
SELECT manual_review_reason,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE 'over 90' END
         AS age_band,
       count(*) AS documents, min(insight_created_at) AS oldest
FROM a GROUP BY ALL
"""

MISFILED_DOCUMENTS_SQL = f"""
SELECT c.document_id, c.file_path, c.document_type AS path_type, i.document_type AS resolved_type
FROM ({CATALOG_REFRESH_SQL}) c JOIN {_I} i USING (document_id)
WHERE c.document_type IS DISTINCT FROM i.document_type
"""

INSIGHT_STATS_SQL = f"""
SELECT count(*) AS documents, avg(overall_confidence_score::DOUBLE) AS avg_confidence,
       count(*) FILTER (WHERE requires_manual_review) AS needing_review,
       CAST(coalesce(sum(total_amount) FILTER (WHERE document_type = 'INVOICE'), 0) AS DECIMAL(38,2)) AS invoice_value,
       CAST(coalesce(sum(total_amount) FILTER (WHERE document_type = 'ROYALTY_STATEMENT'), 0) AS DECIMAL(38,2))
         AS royalty_value,
       CAST(coalesce(sum(total_amount) FILTER (WHERE document_type = 'CONTRACT'), 0) AS DECIMAL(38,2)) AS contract_value,
       max(insight_created_at) AS latest_insight
FROM {_I}
"""

DOCUMENTS_BY_LANGUAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, original_language) AS position, original_language,
       count(*) AS documents
FROM ({CATALOG_REFRESH_SQL}) GROUP BY original_language
"""

RECENT_UPLOADS_SQL = f"""
SELECT row_number() OVER (ORDER BY upload_date DESC, document_id) AS position, document_id, file_name,
       document_type, original_language, file_size_bytes, upload_date
FROM ({CATALOG_REFRESH_SQL}) ORDER BY position LIMIT 10
"""

CORPUS_SUMMARY_SQL = f"""
WITH c AS ({CATALOG_REFRESH_SQL})
SELECT 'all' AS dimension, 'all' AS value, count(*) AS documents FROM c
UNION ALL SELECT 'document_type', document_type, count(*) FROM c GROUP BY document_type
UNION ALL SELECT 'original_language', original_language, count(*) FROM c GROUP BY original_language
"""

PARSED_TEXT_CHECK_SQL = f"""
SELECT row_number() OVER (ORDER BY document_id) AS position, document_id, file_path,
       CAST(coalesce(length(text), 0) AS BIGINT) AS text_length, substring(text, 1, 100) AS preview
FROM ({PARSE_DOCUMENTS_SQL}) ORDER BY position LIMIT 5
"""

RECENT_PARSES_SQL = f"""
SELECT row_number() OVER (ORDER BY processed_at DESC, document_id) AS position, document_id, file_path,
       extraction_mode, page_count, substring(text, 1, 200) AS preview, processed_at
FROM ({PARSE_DOCUMENTS_SQL}) ORDER BY position LIMIT 10
"""

ENRICHMENT_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY document_id) AS position, document_id, document_type, priority_level,
       business_category, total_amount, currency, document_date, vendor_territory, confidence_score
FROM ({ENRICH_DOCUMENTS_SQL}) ORDER BY position LIMIT 10
"""

DOCUMENT_TRACE_SQL = f"""
SELECT 'Catalog' AS stage, document_id, CAST(NULL AS DECIMAL(3,2)) AS confidence FROM ({CATALOG_REFRESH_SQL})
UNION ALL SELECT 'Parsed', document_id, NULL FROM ({PARSE_DOCUMENTS_SQL})
UNION ALL SELECT 'Enriched', document_id, confidence_score FROM ({ENRICH_DOCUMENTS_SQL})
UNION ALL SELECT 'Insights', document_id, overall_confidence_score FROM {_I}
"""


def translation_preview(translated: DataFrame, n: int = 5) -> DataFrame:
    rows = translated.select("document_id", "source_language", "target_language",
                             F.substring("source_text", 1, 100).alias("original_preview"),
                             F.substring("translated_text", 1, 100).alias("translated_preview"))
    return top_k(rows, [F.col("document_id").asc()], n)


# --- formatted output ------------------------------------------------------------

NOT_AVAILABLE = "N/A"


def title_label(c: Column) -> Column:
    """``ROYALTY_STATEMENT`` -> ``Royalty Statement``."""
    return F.initcap(F.replace(F.lower(c), F.lit("_"), F.lit(" ")))


def money(c: Column) -> Column:
    """``$1,234.50``; N/A for NULL."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(c, 2)), F.lit(NOT_AVAILABLE))


def percent(c: Column) -> Column:
    """A 0-1 score as ``83.00%``; N/A for NULL."""
    return F.coalesce(F.concat(F.format_number(c * 100, 2), F.lit("%")), F.lit(NOT_AVAILABLE))


def dashboard_table(insights: DataFrame, **filters) -> DataFrame:
    """The rows of ``insights_filter`` as the dashboard shows them."""
    return insights_filter(insights, **filters).select(
        "document_id", title_label(F.col("document_type")).alias("type"), "vendor_territory",
        money(F.col("total_amount")).alias("amount"), "document_date",
        title_label(F.col("priority_level")).alias("priority"),
        percent(F.col("overall_confidence_score")).alias("confidence"),
        F.when(F.col("requires_manual_review"), "Yes").otherwise("No").alias("needs_review"))


def report_format(queue: DataFrame) -> DataFrame:
    """Human-readable review rows: the export's six columns in display form."""
    return queue.select(
        *([F.col("position")] if "position" in queue.columns else []),
        title_label(F.col("document_type")).alias("Type"),
        F.col("vendor_territory").alias("Vendor/Territory"),
        money(F.col("total_amount")).alias("Amount"),
        title_label(F.col("priority_level")).alias("Priority"),
        percent(F.col("overall_confidence_score")).alias("Confidence"),
        F.date_format(F.col("insight_created_at"), "yyyy-MM-dd HH:mm:ss").alias("Created"),
    )


def _as_one_file(spark, parts: str, target: str) -> None:
    """Move the only part file of ``parts``, a folder that was just written, to ``target``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, to = hadoop.Path(parts), hadoop.Path(target)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-"))
    if fs.exists(to) or not fs.rename(part, to):
        raise FileExistsError(target)
    fs.delete(source, True)


def review_queue_export(queue: DataFrame, folder: str, stamp: str) -> str:
    """Write the formatted queue as UTF-8 CSV ``review_queue_<stamp>.csv`` under ``folder``.

    The queue is a top-k result (at most k rows), so it is written as one file.
    Quotes inside values are escaped by doubling, as spreadsheet tools expect.
    """
    target = f"{folder.rstrip('/')}/review_queue_{stamp}.csv"
    formatted = report_format(queue)
    if "position" in formatted.columns:
        formatted = formatted.orderBy("position").drop("position")
    parts = f"{folder.rstrip('/')}/_review_queue_{uuid.uuid4().hex}"
    (formatted.coalesce(1).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(parts))
    _as_one_file(queue.sparkSession, parts, target)
    return target


DASHBOARD_TABLE_SQL = f"""
SELECT document_id,
       list_aggregate(list_transform(string_split(lower(document_type), '_'), lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')
         AS type,
       vendor_territory, coalesce('$' || format('{{:,.2f}}', CAST(total_amount AS DOUBLE)), 'N/A') AS amount, document_date,
       upper(priority_level[1]) || lower(priority_level[2:]) AS priority,
       coalesce(format('{{:.2f}}%', CAST(overall_confidence_score * 100 AS DOUBLE)), 'N/A') AS confidence,
       CASE WHEN requires_manual_review THEN 'Yes' ELSE 'No' END AS needs_review
FROM ({INSIGHTS_FILTER_SQL})
"""
