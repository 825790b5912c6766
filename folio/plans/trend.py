"""Month-end figures of the document pipeline, added up from what changed in each month.

A document's state holds from the month of a new version or answer until the
month of the next one. Each state is added in its first month and taken away
in the month that ends it, so one pass over listings and answers gives all
months. The monthly changes are a few sums: changes of different documents, or
of later months, can be added to stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators import catalog as cat
from folio.operators import enrich, parse
from folio.plans.metrics import metrics_row
from folio.plans.reports import BUSINESS_TYPES

COUNTS = ["catalog", "enriched", "flagged", "scored"]
SUMS = {"score_sum": "decimal(38,2)", "total_value": "decimal(38,2)"}
TREND_COLUMNS = ["month", "catalog_documents", "enriched_documents", "avg_overall_confidence", "documents_needing_review",
                 "manual_review_percentage", "total_value_processed_usd", "pipeline_health_status"]


def _month(at: str) -> Column:
    return F.trunc(F.col(at).cast("date"), "month")


def month_end_versions(listing: DataFrame) -> DataFrame:
    """Catalog rows as of the end of each month with a listing of the path; they hold from ``since`` to before ``until``."""
    rows = cat.pdf_rows(listing).select("relative_path", "listed_at", *cat.LISTING_VALUES, _month("listed_at").alias("since"),
                                        parse.utf8_decode(F.col("content"))["parse_error"].alias("parse_error"))
    last = rows.groupBy("relative_path", "since").agg(
        F.max_by(F.struct("listed_at", *cat.LISTING_VALUES, "parse_error"), "listed_at").alias("v"))
    following = F.lead("since").over(Window.partitionBy("relative_path").orderBy("since"))
    return (cat.catalog_from_latest(last.select("relative_path", "since", following.alias("until"), "v.*"),
                                    extra=["since", "until", "parse_error"])
            .withColumn("has_text", F.col("parse_error").isNull()).withColumn("page_count", F.lit(None).cast("bigint")))


def month_end_answers(answers: DataFrame) -> DataFrame:
    """Each version's counting answer as of the end of each month with an answer, from ``answered`` to before ``replaced``."""
    last = (answers.where("error IS NULL").groupBy("document_id", "file_md5", _month("answered_at").alias("answer_since"))
            .agg(F.max_by(F.struct("answer_id", "labels", "response"), F.struct("answered_at", "answer_id")).alias("v")))
    following = F.lead("answer_since").over(Window.partitionBy("document_id", "file_md5").orderBy("answer_since"))
    return last.select("document_id", "file_md5", "answer_since", following.alias("answer_until"), "v.*")


def monthly_changes(listing: DataFrame, answer_log: DataFrame) -> DataFrame:
    """Per month: by how much each total changed, and ``listed``, the number of paths listed in it."""
    versions = month_end_versions(listing)
    zero, one = F.lit(0), F.lit(1)
    # Every version first counts as unanswered and in need of review; its answers then change that.
    unanswered = versions.select("since", "until", one.alias("listed"), one.alias("catalog"), zero.alias("enriched"),
                                 one.alias("flagged"), zero.alias("scored"),
                                 *[zero.cast(kind).alias(name) for name, kind in SUMS.items()])
    judged = enrich.insights_table(versions, month_end_answers(answer_log),
                                   keep=("since", "until", "answer_since", "answer_until")).where("enriched")
    score, value = F.col("overall_confidence_score"), F.when(F.col("document_type").isin(BUSINESS_TYPES), F.col("total_amount"))
    answered = judged.select(
        F.greatest("since", "answer_since").alias("since"), F.least("until", "answer_until").alias("until"),
        zero.alias("listed"), zero.alias("catalog"), one.alias("enriched"),
        (F.col("requires_manual_review").cast("int") - 1).alias("flagged"), score.isNotNull().cast("int").alias("scored"),
        F.coalesce(score, zero).cast(SUMS["score_sum"]).alias("score_sum"),
        F.coalesce(value, zero).cast(SUMS["total_value"]).alias("total_value"),
    ).where("until IS NULL OR since < until")
    states = unanswered.unionByName(answered)
    steps = states.withColumn("step", F.explode(F.array(
        F.struct(F.col("since").alias("month"), one.alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))))
    signed = lambda name: F.sum(F.when(F.col("step.sign") > 0, F.col(name)).otherwise(-F.col(name)))
    return steps.where("step.month IS NOT NULL").groupBy("step.month").agg(
        F.sum(F.when(F.col("step.sign") > 0, F.col("listed")).otherwise(0)).alias("listed"),
        *[signed(name).alias(name) for name in COUNTS], *[signed(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def health_trend(changes: DataFrame) -> DataFrame:
    """One row of month-end metrics for each month in which the folder listed a document."""
    # One row a month, so a single task can add them up.
    so_far = Window.orderBy("month")
    nothing = F.lit(None).cast("timestamp_ntz")
    totals = changes.select("month", "listed", *[F.sum(name).over(so_far).alias(name) for name in COUNTS],
                            *[F.sum(name).over(so_far).cast(kind).alias(name) for name, kind in SUMS.items()])
    stages = totals.where("listed > 0").select(
        "*", F.col("catalog").alias("parsed"), F.col("catalog").alias("insights"), F.lit(0).alias("translated"),
        *[nothing.alias(f"last_{stage}") for stage in ("parsed", "translated", "enriched", "insight")])
    return metrics_row(stages, nothing, keep=("month",)).select(*TREND_COLUMNS)
