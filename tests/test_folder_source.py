import os

import pandas as pd
from folio.plans import jobs


def test_jobs_run_on_a_recorded_folder(spark, tmp_path):
    folder, base = tmp_path / "inbox", str(tmp_path / "tables")
    (folder / "invoices").mkdir(parents=True)
    (folder / "invoices" / "a.pdf").write_text("made-up first text")
    (folder / ".b.pdf").write_text("")
    assert jobs.record_folder(spark, base, str(folder)).count() == 2
    assert jobs.record_folder(spark, base, str(folder)).count() == 0
    (folder / "invoices" / "a.pdf").write_text("made-up second text")
    assert jobs.record_folder(spark, base, str(folder)).count() == 1
    texts = {r.file_path: (r.text, r.parse_error) for r in jobs.parse_documents(spark, base).collect()}
    assert texts == {"invoices/a.pdf": ("made-up second text", None), ".b.pdf": (None, "empty file")}


def test_default_ingest_pattern_copies_pdf_files(spark, small_dir, tmp_path):
    rows = jobs.file_ingest(spark, small_dir, destination=str(tmp_path / "all")).collect()
    assert rows and all(r.relative_path.lower().endswith(".pdf") for r in rows)
