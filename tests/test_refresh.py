import datetime as dt

from pyspark.sql import functions as F

from folio.operators import catalog, enrich
from folio.plans import jobs, refresh
from folio.session import fresh_dir
from folio.sources.tables import Tables
from tests.oracle import assert_same

CUTOFF = "2025-12-01 00:00:00"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_document_refresh_counts_and_views(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = fresh_dir(spark, "test-refresh")
    counts, paths = refresh.document_refresh(spark, t.stage_files, t.model_answers, t.glossary, out,
                                             "2026-07-01 00:00:00")
    got = {r.table_name: r.row_count for r in counts.collect()}
    ins = jobs.insights(spark, odd_dir)
    assert got["catalog"] == got["parsed"] == got["insights"] == ins.count()
    assert got["enriched"] == jobs.enrich_documents(spark, odd_dir).count()
    assert got["translated"] == jobs.translate_documents(spark, odd_dir).count()
    stored = spark.table("insights").select(*enrich.INSIGHT_COLUMNS)
    assert _rows(stored, ["document_id", "manual_review_reason", "total_amount"]) == \
        _rows(ins, ["document_id", "manual_review_reason", "total_amount"])
    view = spark.table("processing_metrics").collect()[0].asDict()
    direct = jobs.processing_metrics(spark, odd_dir).collect()[0].asDict()
    assert view == direct
    meta = spark.table("insights").select("metadata.*").columns
    assert meta == ["priority_level", "business_category", "source_language", "extraction_mode",
                    "page_count", "catalog_metadata"]


def test_incremental_equals_full(spark, odd_dir):
    report = jobs.incremental_refresh(spark, odd_dir, CUTOFF, out_dir=fresh_dir(spark, "test-incr"))
    changes = {r.file_path: r.change for r in jobs.catalog_changes(spark, odd_dir, CUTOFF).collect()}
    flags = {r.file_path: r.reprocessed for r in report.collect()}
    assert flags == {p: changes.get(p) in ("new", "changed") for p in flags}
    assert set(flags) == {r.file_path for r in jobs.catalog_refresh(spark, odd_dir).collect()}


def test_incremental_tables_equal_full_recompute(spark, small_dir):
    t = Tables(spark, small_dir)
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    _, prev = refresh.document_refresh(spark, t.stage_files.where(F.col("listed_at") <= cut), t.model_answers,
                                       t.glossary, fresh_dir(spark, "test-prev"), CUTOFF)
    _, paths = refresh.incremental_refresh(spark, prev, t.stage_files.where(F.col("listed_at") > cut),
                                           t.model_answers, t.glossary, fresh_dir(spark, "test-next"))
    _, full = refresh.document_refresh(spark, t.stage_files, t.model_answers, t.glossary,
                                       fresh_dir(spark, "test-full"), CUTOFF)
    for name in refresh.TABLES:
        a = spark.read.parquet(paths[name]).drop("listed_at", "metadata", "enrichment_details")
        b = spark.read.parquet(full[name]).drop("listed_at", "metadata", "enrichment_details")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_merge_catalog_is_idempotent_and_matches_whole(spark, small_dir):
    listing = Tables(spark, small_dir).stage_files
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    first = catalog.build_catalog(listing.where(F.col("listed_at") <= cut))
    merged = catalog.merge_catalog(first, listing.where(F.col("listed_at") > cut))
    again = catalog.merge_catalog(merged, listing.where(F.col("listed_at") > cut))
    whole = catalog.build_catalog(listing)
    cols = catalog.CATALOG_COLUMNS
    assert _rows(merged, cols) == _rows(whole, cols) == _rows(again, cols)


def test_catalog_as_of_and_changes_reference(spark, small_dir):
    as_of_sql = catalog.CATALOG_AS_OF_SQL.replace("$AS_OF", "2025-10-01 00:00:00")
    assert_same(jobs.catalog_as_of(spark, small_dir, "2025-10-01 00:00:00"), small_dir, as_of_sql)
    ch_sql = catalog.CATALOG_CHANGES_SQL.replace("$CUTOFF", CUTOFF)
    assert_same(jobs.catalog_changes(spark, small_dir, CUTOFF), small_dir, ch_sql)
    assert dt is not None


def test_publish_folder_registers_views(spark, small_dir):
    t = Tables(spark, small_dir)
    out = fresh_dir(spark, "test-publish")
    refresh.document_refresh(spark, t.stage_files, t.model_answers, t.glossary, out, "2026-07-01 00:00:00")
    refresh.publish_folder(spark, out, "2026-07-01 00:00:00", prefix="later_")
    n = spark.sql("SELECT count(*) AS n FROM later_insights").first().n
    assert n == jobs.insights(spark, small_dir).count()
    assert spark.sql("SELECT pipeline_health_status FROM later_processing_metrics").count() == 1


def test_parsed_table_stores_text_once_and_views_it(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = fresh_dir(spark, "test-parsed-once")
    _, paths = refresh.document_refresh(spark, t.stage_files, t.model_answers, t.glossary, out,
                                        "2026-07-01 00:00:00")
    stored = spark.read.parquet(paths["parsed"])
    assert "text" not in stored.columns and "parsed_content" in stored.columns
    view = spark.table("parsed").select("document_id", "text", "page_count", "parse_error")
    direct = jobs.parse_documents(spark, odd_dir).select("document_id", "text", "page_count", "parse_error")
    assert view.exceptAll(direct).count() == 0 and direct.exceptAll(view).count() == 0
