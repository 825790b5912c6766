"""Processing metrics: stage row counts, freshness and a pipeline health status.

All figures come from one pass over the per-document outcome (catalog row,
parse outcome, answer match), aggregated in a single ``agg`` -- the one-row
results of the stage tables are never cross-joined.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.enrich import ANSWERED_DOCUMENTS_SQL
from folio.plans.reports import BUSINESS_TYPES

# Health thresholds: (status, min completion %, min mean confidence, max review share % (exclusive)).
HEALTH_RULES = [("Healthy", 95, "0.85", 5), ("Warning", 80, "0.75", 10)]
UNHEALTHY = "Attention Required"

# Totals over the stage tables: those that add up, with their types, and latest times.
SUMMED = {**dict.fromkeys(["catalog", "parsed", "translated", "enriched", "insights", "flagged", "scored"], "bigint"),
          "score_sum": "decimal(38,2)", "total_value": "decimal(38,2)"}
LATEST = ["last_parsed", "last_translated", "last_enriched", "last_insight"]


def _stage_flags(insights: DataFrame) -> DataFrame:
    """Per catalog document: which stage tables hold it."""
    return insights.select(
        "*",
        F.col("has_text").alias("_parsed_text"),
        (F.col("has_text") & (F.col("original_language") != "en")).alias("_translated"),
        F.col("enriched").alias("_enriched"),
    )


def stage_totals(insights: DataFrame) -> DataFrame:
    """One row of raw totals over the stage tables (input: insights with flags)."""
    f = _stage_flags(insights)
    ts = F.col("insight_created_at")
    score = F.col("overall_confidence_score")
    return f.agg(
        F.count(F.lit(1)).alias("catalog"),
        F.count_if(F.col("_translated")).alias("translated"),
        F.count_if(F.col("_enriched")).alias("enriched"),
        F.count_if(F.col("requires_manual_review")).alias("flagged"),
        F.count(score).alias("scored"),
        F.sum(score).alias("score_sum"),
        F.coalesce(F.sum(F.when(F.col("document_type").isin(BUSINESS_TYPES), F.col("total_amount"))),
                   F.lit(0)).cast("decimal(38,2)").alias("total_value"),
        F.max(ts).alias("last_parsed"),
        F.max(F.when(F.col("_translated"), ts)).alias("last_translated"),
        F.max(F.when(F.col("_enriched"), ts)).alias("last_enriched"),
        F.max(ts).alias("last_insight"),
    )


def stage_stats(insights: DataFrame) -> DataFrame:
    """Exactly four rows: catalog, parsed, translated, enriched."""
    t = stage_totals(insights)
    def row(stage, count, latest):
        return F.struct(F.lit(stage).alias("stage"), F.col(count).alias("documents"),
                        latest.cast("timestamp_ntz").alias("latest"))
    rows = F.array(
        row("catalog", "catalog", F.lit(None)),
        row("parsed", "catalog", F.col("last_parsed")),
        row("translated", "translated", F.col("last_translated")),
        row("enriched", "enriched", F.col("last_enriched")),
    )
    return t.select(F.inline(rows))


def _minute_number(ts) -> F.Column:
    """Whole minutes since the epoch of a wall-clock timestamp (zone-independent)."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                               ts.cast("timestamp_ntz"))
    return F.floor(seconds / F.lit(60)).cast("bigint")


def health_status(completion, mean_sum, mean_count, share) -> F.Column:
    """Status from the unrounded mean (tested exactly as sum >= floor * count)."""
    expr = None
    for status, min_completion, min_mean, max_share in HEALTH_RULES:
        ok = ((completion >= min_completion)
              & (mean_sum >= F.lit(Decimal(min_mean)) * mean_count)
              & (mean_count > 0)
              & (share < max_share))
        ok = F.coalesce(ok, F.lit(False))
        expr = F.when(ok, F.lit(status)) if expr is None else expr.when(ok, F.lit(status))
    return expr.otherwise(F.lit(UNHEALTHY))


def processing_metrics(insights: DataFrame, as_of) -> DataFrame:
    """The one-row metrics view; ``insights`` is the insight table with its stage flags."""
    t = stage_totals(insights).select(
        F.col("catalog"), F.col("catalog").alias("parsed"), "translated", "enriched",
        F.col("catalog").alias("insights"), "flagged", "scored", "score_sum", "total_value",
        "last_parsed", "last_translated", "last_enriched", "last_insight")
    return metrics_row(t, as_of)


def metrics_row(t: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final metrics columns for each row of stage totals, after its columns ``keep``."""
    n, done = F.col("catalog"), F.col("insights")
    completion = F.when(n > 0, F.round(done / n * 100, 2))
    share = F.when(done > 0, F.round(F.col("flagged") / done * 100, 2))
    mean = F.when(F.col("scored") > 0, F.col("score_sum").cast("double") / F.col("scored"))
    at = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    at = at.cast("timestamp_ntz")
    return t.select(
        *keep, n.alias("catalog_documents"),
        F.greatest(n - done, F.lit(0)).cast("bigint").alias("pending_documents"),
        done.alias("completed_documents"),
        F.lit(0).cast("bigint").alias("failed_documents"),
        F.col("parsed").alias("parsed_documents"),
        F.col("translated").alias("translated_documents"),
        F.col("enriched").alias("enriched_documents"),
        done.alias("insight_documents"),
        completion.cast("double").alias("completion_percentage"),
        F.round(mean, 4).alias("avg_overall_confidence"),
        F.col("flagged").alias("documents_needing_review"),
        share.cast("double").alias("manual_review_percentage"),
        F.col("total_value").alias("total_value_processed_usd"),
        F.col("last_parsed").alias("last_parsing_timestamp"),
        F.col("last_translated").alias("last_translation_timestamp"),
        F.col("last_enriched").alias("last_enrichment_timestamp"),
        F.col("last_insight").alias("last_insight_timestamp"),
        (_minute_number(at) - _minute_number(F.col("last_insight"))).alias("minutes_since_last_insight"),
        health_status(completion, F.col("score_sum"), F.col("scored"), share).alias("pipeline_health_status"),
    )


# Reference SQL (DuckDB) at as_of 2026-07-01 00:00:00.

_TOTALS_SQL = f"""
SELECT count(*) AS n,
       count(*) FILTER (WHERE parse_error IS NULL AND original_language <> 'en') AS translated,
       count(*) FILTER (WHERE enriched) AS enriched,
       count(*) FILTER (WHERE reason IS NOT NULL) AS flagged,
       avg(confidence::DOUBLE) AS mean_conf,
       sum(confidence) AS conf_sum, count(confidence) AS conf_n,
       CAST(coalesce(sum(amount) FILTER (WHERE coalesce(resolved_type, document_type)
            IN ('INVOICE', 'ROYALTY_STATEMENT', 'CONTRACT')), 0) AS DECIMAL(38,2)) AS total_value,
       max(upload_date) AS last_parsed,
       max(upload_date) FILTER (WHERE parse_error IS NULL AND original_language <> 'en') AS last_translated,
       max(upload_date) FILTER (WHERE enriched) AS last_enriched
FROM (SELECT *, CASE WHEN NOT enriched THEN 'x' WHEN confidence < 0.80 THEN 'x'
                     WHEN amount > 100000 THEN 'x' END AS reason
      FROM ({ANSWERED_DOCUMENTS_SQL}))
"""

STAGE_STATS_SQL = f"""
WITH t AS ({_TOTALS_SQL})
SELECT 'catalog' AS stage, n AS documents, CAST(NULL AS TIMESTAMP) AS latest FROM t
UNION ALL SELECT 'parsed', n, last_parsed FROM t
UNION ALL SELECT 'translated', translated, last_translated FROM t
UNION ALL SELECT 'enriched', enriched, last_enriched FROM t
"""

PROCESSING_METRICS_SQL = f"""
WITH t AS ({_TOTALS_SQL}),
m AS (SELECT *, CASE WHEN n > 0 THEN round(n / n * 100, 2) END AS completion,
             CASE WHEN n > 0 THEN round(flagged / n * 100, 2) END AS share FROM t)
SELECT n AS catalog_documents, 0::BIGINT AS pending_documents, n AS completed_documents,
       0::BIGINT AS failed_documents, n AS parsed_documents, translated AS translated_documents,
       enriched AS enriched_documents, n AS insight_documents,
       completion::DOUBLE AS completion_percentage, round(mean_conf, 4) AS avg_overall_confidence,
       flagged AS documents_needing_review, share::DOUBLE AS manual_review_percentage,
       total_value AS total_value_processed_usd, last_parsed AS last_parsing_timestamp,
       last_translated AS last_translation_timestamp, last_enriched AS last_enrichment_timestamp,
       last_parsed AS last_insight_timestamp,
       date_diff('minute', date_trunc('minute', last_parsed), TIMESTAMP '2026-07-01 00:00:00')
         AS minutes_since_last_insight,
       CASE WHEN completion >= 95 AND conf_sum >= 0.85 * conf_n AND conf_n > 0 AND share < 5 THEN 'Healthy'
            WHEN completion >= 80 AND conf_sum >= 0.75 * conf_n AND conf_n > 0 AND share < 10 THEN 'Warning'
            ELSE 'Attention Required' END AS pipeline_health_status
FROM m
"""


def stage_figures(catalog: DataFrame, parsed: DataFrame, translated: DataFrame, enriched: DataFrame,
                  insights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What each row of the stored stage tables adds to the totals, after its columns ``keep``."""
    one = F.lit(1).cast("bigint")
    score = F.col("overall_confidence_score")
    value = F.when(F.col("document_type").isin(BUSINESS_TYPES), F.col("total_amount"))
    parts = [
        catalog.select(*keep, one.alias("catalog")),
        parsed.select(*keep, one.alias("parsed"), F.col("processed_at").alias("last_parsed")),
        translated.select(*keep, one.alias("translated"), F.col("translated_at").alias("last_translated")),
        enriched.select(*keep, one.alias("enriched"), F.col("enriched_at").alias("last_enriched")),
        insights.select(*keep, one.alias("insights"), F.when(F.col("requires_manual_review"), one).alias("flagged"),
                        F.when(score.isNotNull(), one).alias("scored"), score.alias("score_sum"),
                        value.alias("total_value"), F.col("insight_created_at").alias("last_insight")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def total_figures(figures: DataFrame) -> DataFrame:
    """One row of totals over ``stage_figures``."""
    return figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in SUMMED.items()],
                       *[F.max(c).alias(c) for c in LATEST])


def replace_figures(totals: DataFrame, new: DataFrame, former: DataFrame) -> DataFrame:
    """``totals`` after rows with the ``former`` figures gave way to rows with the ``new`` ones.

    ``recount`` is true if a latest time may have gone with the former rows,
    so that it has to be looked up in the whole tables.
    """
    parts = [totals.select(*SUMMED, *LATEST), total_figures(new), total_figures(former)]
    rows = reduce(DataFrame.unionByName, [part.withColumn("_part", F.lit(n)) for n, part in enumerate(parts)])
    before, added, gone = [lambda c, n=n: F.max(F.when(F.col("_part") == n, F.col(c))) for n in range(3)]
    lost = [F.coalesce(gone(c) >= before(c), F.lit(False)) & ~F.coalesce(added(c) >= before(c), F.lit(False)) for c in LATEST]
    return rows.agg(
        *[F.sum(F.when(F.col("_part") == 2, -F.col(c)).otherwise(F.col(c))).cast(kind).alias(c) for c, kind in SUMMED.items()],
        *[F.max(F.when(F.col("_part") < 2, F.col(c))).alias(c) for c in LATEST],
        reduce(lambda a, b: a | b, lost).alias("recount"))


def metrics_from_tables(catalog: DataFrame, parsed: DataFrame, translated: DataFrame, enriched: DataFrame,
                        insights: DataFrame, as_of) -> DataFrame:
    """The metrics row over stored stage tables: one scan of each table, added up together."""
    return metrics_row(total_figures(stage_figures(catalog, parsed, translated, enriched, insights)), as_of)
