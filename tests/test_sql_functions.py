from pyspark.sql import functions as F

from folio.functions import sql as sqlfn
from folio.operators import extract, parse, text
from folio.plans import jobs
from folio.sources.tables import Tables


def test_sql_functions_match_dataframe_jobs(spark, odd_dir):
    t = Tables(spark, odd_dir)
    sqlfn.register_sql_functions(spark, t.glossary, t.label_cues, t.stop_words)
    parsed = parse.parse_documents(t.stage_files)
    parsed.createOrReplaceTempView("parsed_for_sql")
    via_sql = spark.sql("""
        SELECT document_id, folio_translate(text, original_language) AS tr,
               folio_detect_language(text) AS d, folio_classify(coalesce(
                 CASE WHEN original_language <> 'en' THEN folio_translate(text, original_language) END, text)) AS labels,
               folio_extract(text) AS response
        FROM parsed_for_sql WHERE text IS NOT NULL""")
    tr = {r.document_id: r.translated_text for r in jobs.translate_documents(spark, odd_dir).collect()}
    det = {r.document_id: (r.detected_language, r.hits) for r in jobs.detect_language(spark, odd_dir).collect()}
    cls = {r.document_id: list(r.labels) for r in jobs.classify_documents(spark, odd_dir).collect()}
    ex = {r.document_id: r.response for r in jobs.extract_fields(spark, odd_dir).collect()}
    rows = via_sql.collect()
    assert rows
    for r in rows:
        if r.document_id in tr:
            assert r.tr == tr[r.document_id]
        assert (r.d.detected_language, r.d.hits) == det[r.document_id]
        assert list(r.labels) == cls[r.document_id]
        assert r.response == ex[r.document_id]


def test_parse_function(spark, odd_dir):
    t = Tables(spark, odd_dir)
    sqlfn.register_sql_functions(spark, t.glossary, t.label_cues, t.stop_words)
    rows = t.stage_files.select(F.expr("folio_parse(content)").alias("p"),
                                parse.utf8_decode(F.col("content")).alias("q")).collect()
    assert all(r.p.text == r.q.text and r.p.parse_error == r.q.parse_error for r in rows)
    assert extract and text


def test_sql_functions_compute_shared_values_once(spark, small_dir):
    plan = jobs.sql_functions(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^\\p{L}]+") == 1  # words for language detection
    assert plan.count("substring(") == 2  # the part that is classified, of the text and of its translation
