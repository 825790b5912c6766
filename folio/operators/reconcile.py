"""Reconciliation of documents against the billing exports they were printed from.

A document names its invoice or statement number in its text; the first
such number links it to the export.  Documents and export totals are full
outer joined on that number, so unmatched numbers on either side show up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import answers, billing, enrich, parse, text
from folio.operators.billing import INVOICE_TOTALS_SQL, ROYALTY_TOTALS_SQL
from folio.operators.enrich import DOCUMENT_INSIGHTS_SQL
from folio.operators.parse import PARSE_DOCUMENTS_SQL


def _status(has_doc, known, extracted, computed):
    return (F.when(~has_doc, F.lit("no document"))
            .when(~known, F.lit("no billing record"))
            .when(extracted.isNull(), F.lit("no amount"))
            .when(extracted == computed, F.lit("match"))
            .otherwise(F.lit("mismatch")))


def reconcile_totals(insights: DataFrame, totals: DataFrame, number_col: str, total_col: str) -> DataFrame:
    """Documents naming a number vs. the export's computed total for that number.

    ``insights`` are insight rows with the number printed in the document.
    """
    docs = insights.where(F.col(number_col).isNotNull()).select(
        "document_id", number_col, F.col("total_amount").alias("extracted"), F.lit(True).alias("_doc"))
    t = totals.select(number_col, F.col(total_col).alias("computed"), F.lit(True).alias("_known"))
    j = docs.join(t, number_col, "full_outer")
    has_doc = F.coalesce(F.col("_doc"), F.lit(False))
    known = F.coalesce(F.col("_known"), F.lit(False))
    extracted, computed = F.col("extracted"), F.col("computed")
    return j.select(
        number_col, "document_id", extracted.alias("extracted"), computed.alias("computed"),
        F.when(extracted.isNotNull() & computed.isNotNull(), extracted - computed)
        .cast("decimal(18,2)").alias("difference"),
        _status(has_doc, known, extracted, computed).alias("status"))


def _named_insights(listing: DataFrame, answer_log: DataFrame, number_col: str, pattern: str) -> DataFrame:
    """Insight rows with the number each text names; only the number leaves the parse, not the text."""
    docs = parse.documents(listing, with_text=False, with_pages=False,
                           derived={number_col: lambda c: text.first_number(c, pattern)})
    return enrich.insights_table(docs, answers.latest_answers(answer_log), keep=(number_col,))


def invoice_reconciliation(listing: DataFrame, answer_log: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    insights = _named_insights(listing, answer_log, "invoice_no", text.INVOICE_NUMBER)
    return reconcile_totals(insights, billing.invoice_totals(invoice_lines), "invoice_no", "grand_total")


def royalty_reconciliation(listing: DataFrame, answer_log: DataFrame, royalty_lines: DataFrame) -> DataFrame:
    insights = _named_insights(listing, answer_log, "statement_no", text.STATEMENT_NUMBER)
    return reconcile_totals(insights, billing.royalty_totals(royalty_lines), "statement_no", "total")


def line_item_reconciliation(listing: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Printed item lines vs. billing lines, matched on (invoice_no, line_no)."""
    docs = parse.documents(listing, with_text=False, with_pages=False, derived={
        "invoice_no": lambda c: text.first_number(c, text.INVOICE_NUMBER), "item_lines": text.item_lines})
    named = docs.where(F.col("invoice_no").isNotNull()).select("document_id", "invoice_no", "item_lines")
    printed = (text.split_item_lines(named)
               .select("invoice_no", "line_no", "document_id", F.col("item").alias("p_item"),
                       F.col("quantity").alias("p_qty"), F.col("unit_price").alias("p_price"),
                       F.lit(True).alias("_printed")))
    billed = (invoice_lines.distinct()
              .select("invoice_no", "line_no", F.col("description").alias("b_desc"),
                      F.col("quantity").alias("b_qty"), F.col("unit_price").alias("b_price"),
                      F.lit(True).alias("_billed")))
    j = printed.join(billed, ["invoice_no", "line_no"], "full_outer")
    status = (F.when(F.col("_billed").isNull(), F.lit("only printed"))
              .when(F.col("_printed").isNull(), F.lit("only billed"))
              .when(~F.coalesce(F.col("p_price") == F.col("b_price"), F.lit(False)), F.lit("price differs"))
              .when(~F.col("p_qty").eqNullSafe(F.col("b_qty")), F.lit("quantity differs"))
              .when(~F.col("p_item").eqNullSafe(F.col("b_desc")), F.lit("description differs"))
              .otherwise(F.lit("match")))
    return j.select("invoice_no", "line_no", "document_id", status.alias("status"))


# Reference SQL (DuckDB).


def _reconciliation_sql(number_col: str, prefix: str, totals_sql: str, total_col: str, lines: str) -> str:
    return f"""
WITH p AS (SELECT document_id, nullif(regexp_extract(text, '({prefix}-[0-9]{{10}})(?:[^0-9]|$)', 1), '')
                    AS {number_col}
           FROM ({PARSE_DOCUMENTS_SQL}) WHERE text IS NOT NULL),
docs AS (SELECT p.*, i.total_amount AS extracted FROM p LEFT JOIN ({DOCUMENT_INSIGHTS_SQL}) i USING (document_id)
         WHERE {number_col} IS NOT NULL),
t AS (SELECT {number_col}, {total_col} AS computed FROM ({totals_sql})),
j AS (SELECT coalesce(docs.{number_col}, t.{number_col}) AS {number_col}, docs.document_id, docs.extracted,
             t.computed, docs.{number_col} IS NOT NULL AS has_doc, t.{number_col} IS NOT NULL AS known
      FROM docs FULL OUTER JOIN t ON docs.{number_col} = t.{number_col})
SELECT {number_col}, document_id, extracted, computed,
       CASE WHEN extracted IS NOT NULL AND computed IS NOT NULL THEN CAST(extracted - computed AS DECIMAL(18,2))
       END AS difference,
       CASE WHEN NOT has_doc THEN 'no document' WHEN NOT known THEN 'no billing record'
            WHEN extracted IS NULL THEN 'no amount' WHEN extracted = computed THEN 'match'
            ELSE 'mismatch' END AS status
FROM j
"""


INVOICE_RECONCILIATION_SQL = _reconciliation_sql("invoice_no", "INV", INVOICE_TOTALS_SQL, "grand_total",
                                                 "invoice_lines")
ROYALTY_RECONCILIATION_SQL = _reconciliation_sql("statement_no", "RS", ROYALTY_TOTALS_SQL, "total",
                                                 "royalty_lines")
