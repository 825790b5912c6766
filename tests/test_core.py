import pytest

from folio.operators import answers, catalog, enrich, parse
from folio.sources.tables import Tables
from tests.oracle import assert_same

DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("d", DIRS)
def test_catalog_refresh(spark, request, d):
    path = request.getfixturevalue(d)
    t = Tables(spark, path)
    assert assert_same(catalog.catalog_refresh(t.stage_files), path, catalog.CATALOG_REFRESH_SQL) > 0


@pytest.mark.parametrize("d", DIRS)
def test_file_listing(spark, request, d):
    path = request.getfixturevalue(d)
    t = Tables(spark, path)
    assert_same(catalog.file_listing(t.stage_files), path, catalog.FILE_LISTING_SQL)


@pytest.mark.parametrize("d", DIRS)
def test_parse_documents(spark, request, d):
    path = request.getfixturevalue(d)
    t = Tables(spark, path)
    assert_same(parse.parse_documents(t.stage_files), path, parse.PARSE_DOCUMENTS_SQL)
    assert_same(parse.parse_failures(t.stage_files), path, parse.PARSE_FAILURES_SQL)


@pytest.mark.parametrize("d", DIRS)
def test_answers(spark, request, d):
    path = request.getfixturevalue(d)
    t = Tables(spark, path)
    assert_same(answers.latest_answers(t.model_answers), path, answers.LATEST_ANSWERS_SQL)
    assert_same(answers.model_call_stats(t.model_answers), path, answers.MODEL_CALL_STATS_SQL)
    assert_same(answers.answer_validation(t.model_answers), path, answers.ANSWER_VALIDATION_SQL)


@pytest.mark.parametrize("d", DIRS)
def test_enrich_and_insights(spark, request, d):
    path = request.getfixturevalue(d)
    t = Tables(spark, path)
    assert_same(enrich.enrich_documents(t.stage_files, t.model_answers), path, enrich.ENRICH_DOCUMENTS_SQL)
    assert_same(enrich.document_insights(t.stage_files, t.model_answers), path, enrich.DOCUMENT_INSIGHTS_SQL)
    assert_same(enrich.field_cast_failures(t.stage_files, t.model_answers), path,
                enrich.FIELD_CAST_FAILURES_SQL)
