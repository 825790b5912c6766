from collections import Counter

import pytest

from folio.operators import answers, labels, reconcile
from folio.plans import jobs
from tests import brute
from tests.oracle import assert_same

CASES = [
    ("invoice_reconciliation", reconcile.INVOICE_RECONCILIATION_SQL),
    ("royalty_reconciliation", reconcile.ROYALTY_RECONCILIATION_SQL),
    ("label_consensus", labels.LABEL_CONSENSUS_SQL),
    ("documents_to_reprocess", answers.DOCUMENTS_TO_REPROCESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("d", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, d, name, sql):
    path = request.getfixturevalue(d)
    assert_same(getattr(jobs, name)(spark, path), path, sql)


@pytest.mark.parametrize("d", ["small_dir", "odd_dir"])
def test_line_item_reconciliation_statuses(spark, request, d):
    path = request.getfixturevalue(d)
    printed = {}
    import re
    for r in jobs.extract_line_items(spark, path).collect():
        printed.setdefault(r.document_id, []).append(r)
    named = {}
    for doc, _, _, text in brute.parsed_rows(path):
        m = re.search(r"INV-[0-9]{10}(?![0-9])", text)
        if m:
            named[doc] = m.group(0)
    billed = {(r[0], r[1]): r for r in set(brute.table(path, "invoice_lines"))}
    expected = []
    seen = set()
    for doc, inv in named.items():
        for p in printed.get(doc, []):
            b = billed.get((inv, p.line_no))
            seen.add((inv, p.line_no))
            if b is None:
                s = "only printed"
            elif b[4] is None or b[4] != p.unit_price:
                s = "price differs"
            elif b[3] != p.quantity:
                s = "quantity differs"
            elif b[2] != p.item:
                s = "description differs"
            else:
                s = "match"
            expected.append((inv, p.line_no, doc, s))
    expected += [(k[0], k[1], None, "only billed") for k in billed if k not in seen]
    got = [(r.invoice_no, r.line_no, r.document_id, r.status)
           for r in jobs.line_item_reconciliation(spark, path).collect()]
    assert Counter(got) == Counter(expected)


def test_classifier_agreement_counts(spark, small_dir):
    truth = {(r.document_id, r.file_md5): r.label for r in jobs.label_consensus(spark, small_dir).collect()}
    model = {(r.document_id, r.file_md5): r.labels for r in jobs.latest_answers(spark, small_dir).collect()}
    cues = {r.document_id: r.labels for r in jobs.classify_documents(spark, small_dir).collect()}
    expected = Counter()
    for r in jobs.catalog_refresh(spark, small_dir).collect():
        version = (r.document_id, r.file_md5)
        if version in truth:
            readable = r.document_id in cues
            for source, found in (("model", model.get(version)), ("cues", cues.get(r.document_id))):
                expected[source, truth[version], found[0] if readable and found else "NONE"] += 1
    got = {(r.source, r.truth, r.predicted): r.documents for r in jobs.classifier_agreement(spark, small_dir).collect()}
    assert got == expected and len({s for s, _, _ in got}) == 2
