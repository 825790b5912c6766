import os

from pyspark.sql import functions as F

from folio.operators import extract, labels, parse, text
from folio.plans import jobs
from folio.sources.tables import Tables


def _mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_extracted_invoice_totals_match_billing(spark):
    d = _mid()
    ex = jobs.extract_fields(spark, d)
    named = jobs.parse_documents(spark, d).select(
        "document_id", text.first_number(F.col("text"), text.INVOICE_NUMBER).alias("invoice_no"))
    totals = jobs.invoice_totals(spark, d).select("invoice_no", "grand_total")
    j = (ex.where(F.col("total_amount").isNotNull()).join(named, "document_id").join(totals, "invoice_no")
         .withColumn("ok", F.col("total_amount").cast("decimal(18,2)") == F.col("grand_total")))
    stats = j.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("ok").cast("double")).alias("share")).collect()[0]
    assert stats.n > 100 and stats.share >= 0.8, stats


def test_extractor_answers_feed_enrichment(spark, small_dir):
    t = Tables(spark, small_dir)
    docs = parse.documents(t.stage_files, with_text=True)
    cues = text.classify_documents(parse.parsed_view(docs), text.glossary_translator(t.glossary),
                                   text.cue_classifier(t.label_cues))
    answers = extract.answers_from_rules(docs, cues)
    from folio.operators import enrich
    enriched = enrich.enriched_table(docs, answers)
    assert enriched.count() == docs.where("text is not null").count()
    assert enriched.where("confidence_score >= 0.5").count() > 0
