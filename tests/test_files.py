import hashlib
import os

import pytest
from folio.plans import jobs
from tests import brute


def test_file_ingest_writes_identical_bytes(spark, small_dir, tmp_path):
    dest = str(tmp_path / "store")
    report = jobs.file_ingest(spark, small_dir, pattern=r"^invoices/", destination=dest).collect()
    assert report
    current = {}
    for p, content, listed in ((r[0], r[4], r[5]) for r in brute.table(small_dir, "stage_files")):
        if p.startswith("invoices/") and (p not in current or listed > current[p][1]):
            current[p] = (content, listed)
    assert {r.relative_path for r in report} == set(current)
    for r in report:
        content = current[r.relative_path][0]
        if content is None:
            assert r.status == "missing" and r.bytes is None
        else:
            data = open(os.path.join(dest, r.relative_path), "rb").read()
            assert data == bytes(content) and r.md5 == hashlib.md5(data).hexdigest() and r.bytes == len(data)


def test_ingest_copies_all_files_however_its_report_is_read(spark, small_dir, tmp_path):
    from folio.plans import jobs
    report = jobs.file_ingest(spark, small_dir, destination=str(tmp_path))
    report.limit(1).collect()
    copied = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*") if p.is_file()}
    assert len(copied) == report.where("status = 'copied'").count()
    report.collect()
    assert copied == {p: p.stat().st_mtime_ns for p in copied}
