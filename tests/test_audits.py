import re

import pytest
from folio.plans import jobs
from tests import brute


def test_extraction_accuracy_counts(spark, small_dir):
    got = {(r.document_type, r.language, r.field): r for r in jobs.extraction_accuracy(spark, small_dir).collect()}
    totals = {r.invoice_no: r for r in jobs.invoice_totals(spark, small_dir).collect()}
    answers = {r.document_id: r for r in jobs.extract_fields(spark, small_dir).collect()}
    language = {r.document_id: r.original_language for r in jobs.parse_documents(spark, small_dir).collect()}
    expected = {}
    for doc, _, _, text in brute.parsed_rows(small_dir):
        number = re.search(r"INV-[0-9]{10}(?![0-9])", text)
        record = totals.get(number and number.group(0))
        if record is None:
            continue
        for field, truth in (("document_date", str(record.issue_date)), ("currency", record.currency)):
            counts = expected.setdefault(("INVOICE", language[doc], field), [0, 0, 0])
            given = answers[doc][field]
            for k, yes in enumerate((True, given is not None, given == truth)):
                counts[k] += yes
    for key, counts in expected.items():
        assert [got[key].documents, got[key].answered, got[key].correct] == counts, key
    assert {k[0] for k in got} == {"INVOICE", "ROYALTY_STATEMENT"}
