from pyspark.sql import functions as F

from folio.plans import refresh
from folio.session import fresh_dir
from folio.sources.tables import Tables
from folio.operators import text
from folio.streaming import documents as doc_stream

AS_OF = "2026-07-01 00:00:00"


def test_metrics_follow_replaced_documents_without_reading_all_tables(spark, small_dir, monkeypatch):
    """Later batches replace some documents; each row of metrics equals the one over the whole current tables."""
    t = Tables(spark, small_dir)
    translator = text.glossary_translator(t.glossary)
    listing = t.stage_files.where("listed_at IS NOT NULL").localCheckpoint()
    first = listing.where("hash(relative_path) % 3 = 0")
    later = F.col("listed_at") + F.expr("INTERVAL 9 YEARS")
    # Made up for the test: known files listed again, without text or with another time of change.
    emptied = first.where("hash(relative_path) % 2 = 0").withColumns({"listed_at": later, "content": F.lit(b""), "size": F.lit(0).cast("long")})
    restored = first.withColumns({"listed_at": later + F.expr("INTERVAL 9 YEARS"), "last_modified": F.col("last_modified") - F.expr("INTERVAL 1 YEAR")})
    batches = [first, listing.where("hash(relative_path) % 3 <> 0").unionByName(emptied), first, restored]
    out = fresh_dir(spark, "stream-metrics")
    hook = doc_stream.metrics_after_batch(out, AS_OF)
    whole = []
    current = doc_stream.current_tables
    monkeypatch.setattr(doc_stream, "current_tables", lambda *a: whole.append(1) or current(*a))
    for n, batch in enumerate(batches):
        doc_stream.process_batch(batch, n, out, t.model_answers, translator)
        for _ in range(2):  # a repeated batch changes nothing
            hook(spark, n)
            got = spark.read.parquet(f"{out}/_metrics/batch_id={n}").collect()
            assert got == refresh.metrics_view(current(spark, out), AS_OF).collect()
        if n == 2:
            assert len(whole) == 2  # only the first batch, which was run twice, read the tables whole


def test_a_replaced_latest_time_is_looked_up_again(spark, small_dir):
    t = Tables(spark, small_dir)
    translator = text.glossary_translator(t.glossary)
    # Made up for the test: the file changed last is listed again with an older time of change.
    newest = t.stage_files.where("lower(relative_path) LIKE '%.pdf'").orderBy(F.desc("last_modified")).limit(1).localCheckpoint()
    older = newest.withColumns({"listed_at": F.expr("listed_at + INTERVAL 9 YEARS"), "last_modified": F.expr("last_modified - INTERVAL 9 YEARS")})
    out = fresh_dir(spark, "stream-latest")
    hook = doc_stream.metrics_after_batch(out, AS_OF)
    rows = []
    for n, batch in enumerate([t.stage_files, older]):
        doc_stream.process_batch(batch, n, out, t.model_answers, translator)
        hook(spark, n)
        rows += spark.read.parquet(f"{out}/_metrics/batch_id={n}").collect()
        assert rows[-1] == refresh.metrics_view(current := doc_stream.current_tables(spark, out), AS_OF).first()
    assert rows[1].last_parsing_timestamp < rows[0].last_parsing_timestamp and current["catalog"].count() == rows[1].catalog_documents
