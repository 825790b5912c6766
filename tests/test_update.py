"""Tables updated in place against full runs over the same rows."""

from pyspark.sql import functions as F

from folio.plans import jobs, refresh, update
from folio.session import fresh_dir
from folio.sources.stored import StoredTables
from folio.sources.tables import Tables

CUTOFF = "2025-10-01 00:00:00"


def _full(spark, t, listing, answers):
    """The five tables of a full run, with the columns that count."""
    _, paths = refresh.document_refresh(spark, listing, answers, t.glossary, fresh_dir(spark, "test-full"), CUTOFF)
    return {name: _shown(name, spark.read.parquet(p)) for name, p in paths.items()}


def _shown(name, rows):
    rows = rows.withColumn("text", F.col("parsed_content.content")) if name == "parsed" else rows
    return {r["document_id"]: tuple(r) for r in rows.select("document_id", *(c for c in update.SHOWN[name] if c != "document_id")).collect()}


def test_updates_equal_full_runs_and_report_the_difference(spark, odd_dir):
    t, root = Tables(spark, odd_dir), fresh_dir(spark, "test-tables")
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    early = t.stage_files.where(F.col("listed_at") <= cut), t.model_answers.where(F.col("answered_at") <= cut)
    before = _full(spark, t, *early)
    update.update_tables(spark, root, *early, t.glossary, buckets=4)
    assert {n: _shown(n, StoredTables(spark, root).read(n)) for n in before} == before
    after = _full(spark, t, t.stage_files, t.model_answers)
    report = update.update_tables(spark, root, t.stage_files, t.model_answers, t.glossary).collect()
    assert {n: _shown(n, StoredTables(spark, root).read(n)) for n in after} == after
    for r in report:
        old, new = before[r["table_name"]], after[r["table_name"]]
        both = old.keys() & new.keys()
        updated = sum(old[k] != new[k] for k in both)
        assert tuple(r)[1:] == (len(new.keys() - old), updated, len(old.keys() - new), len(both) - updated), r
    stored = StoredTables(spark, root)
    again = update.update_tables(spark, root, t.stage_files, t.model_answers, t.glossary).collect()
    assert all((r["inserted"], r["updated"], r["deleted"]) == (0, 0, 0) for r in again)
    assert StoredTables(spark, root).version == stored.version


def test_late_answers_reach_the_stored_insights(spark, odd_dir):
    t = Tables(spark, odd_dir)
    early = t.model_answers.where(F.col("answered_at") <= F.lit(CUTOFF).cast("timestamp_ntz"))
    old, new = _full(spark, t, t.stage_files, early)["insights"], _full(spark, t, t.stage_files, t.model_answers)["insights"]
    rows = {r["document_id"]: r for r in jobs.late_answer_refresh(spark, odd_dir, CUTOFF).collect()}
    assert {k for k in new if old[k] != new[k]} <= rows.keys() and any(r["first_answer"] for r in rows.values())
    reason, amount = (update.SHOWN["insights"].index(c) for c in ("manual_review_reason", "total_amount"))
    for k, r in rows.items():
        assert (r["previous_reason"], r["manual_review_reason"]) == (old[k][reason], new[k][reason])
        assert (r["previous_amount"], r["total_amount"]) == (old[k][amount], new[k][amount])


def test_incremental_refresh_takes_late_answers(spark, odd_dir):
    t = Tables(spark, odd_dir)
    early = t.model_answers.where(F.col("answered_at") <= F.lit(CUTOFF).cast("timestamp_ntz"))
    _, previous = refresh.document_refresh(spark, t.stage_files, early, t.glossary, fresh_dir(spark, "test-early"), CUTOFF)
    report, paths = refresh.incremental_refresh(spark, previous, t.stage_files.where("false"), t.model_answers, t.glossary,
                                                fresh_dir(spark, "test-late"))
    assert not report.where("reprocessed").count()
    assert _shown("insights", spark.read.parquet(paths["insights"])) == _full(spark, t, t.stage_files, t.model_answers)["insights"]


def test_only_touched_buckets_are_written(spark):
    root = fresh_dir(spark, "test-buckets")
    rows = spark.range(1000).selectExpr("concat('DOC_', id) AS document_id", "id AS n")
    first = StoredTables(spark, root, buckets=16).update({"t": (rows.select("document_id"), rows)})
    one = rows.where("n = 7").withColumn("n", F.lit(-7).cast("long"))
    second = first.update({"t": (one.select("document_id"), one)})
    assert sum(first.folders[k] != second.folders[k] for k in first.folders) == 1
    assert (first.read("t").agg(F.sum("n")).first()[0], second.read("t").agg(F.sum("n")).first()[0]) == (499500, 499486)
    # A manifest that was not finished does not count.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/manifests/0000000009-part")
    assert StoredTables(spark, root).version == second.version


def test_first_run_compares_nothing(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(update, "_digests", None)
    t = Tables(spark, small_dir)
    report = update.update_tables(spark, f"{tmp_path}/tables", t.stage_files, t.model_answers, t.glossary).collect()
    assert all(r["inserted"] and not (r["updated"] or r["deleted"] or r["unchanged"]) for r in report)
