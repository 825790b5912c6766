import re
import time
from decimal import Decimal

import pytest

from folio.plans import jobs
from tests import brute


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request):
    path = request.getfixturevalue(request.param)
    return path, brute.parsed_rows(path)


def _glossary(path):
    g = {}
    for lang, phrase, english in brute.table(path, "glossary"):
        g.setdefault(lang, {})[phrase] = english
    return g


def test_translate_documents(spark, data):
    path, docs = data
    g = _glossary(path)
    expected = {d: brute.translate(t, g.get(lang, {})) for d, _, lang, t in docs if lang != "en"}
    got = {r.document_id: r.translated_text for r in jobs.translate_documents(spark, path).collect()}
    assert got == expected


def test_classify_documents(spark, data):
    path, docs = data
    g = _glossary(path)
    cues = [(r[0], r[1], r[3]) for r in brute.table(path, "label_cues")]
    expected = {}
    for d, _, lang, t in docs:
        source = brute.translate(t, g.get(lang, {})) if lang != "en" else t
        expected[d] = brute.classify(source, cues)
    got = {r.document_id: list(r.labels) for r in jobs.classify_documents(spark, path).collect()}
    assert got == expected


def test_detect_language(spark, data):
    path, docs = data
    words = {}
    for lang, word in brute.table(path, "stop_words"):
        words.setdefault(lang, set()).add(word)
    expected = {d: brute.detect(t, words) for d, _, _, t in docs}
    got = {r.document_id: (r.detected_language, r.hits) for r in jobs.detect_language(spark, path).collect()}
    assert got == expected
    mism = {r.document_id for r in jobs.language_mismatch(spark, path).collect()}
    assert mism == {d for d, _, lang, _ in docs if expected[d][1] > 0 and expected[d][0] != lang}


def test_token_usage(spark, data):
    path, docs = data
    types = {r.document_id: r.document_type for r in jobs.catalog_refresh(spark, path).collect()}
    agg = {}
    for d, _, lang, t in docs:
        a = agg.setdefault((types[d], lang), [0, 0, 0])
        a[0] += 1
        a[1] += len(t.split())
        a[2] += len(t[:4000].split())
    got = {(r.document_type, r.original_language): [r.documents, r.tokens, r.classifier_tokens]
           for r in jobs.token_usage(spark, path).collect()}
    assert got == agg


LINE = re.compile(r"^([0-9]+)\. (.*) \[([^\]]*)\] \| (-?[0-9]+) \| \$(-?[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2})"
                  r" \| \$(-?[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2})$")


def test_extract_line_items(spark, data):
    path, docs = data
    expected = []
    for d, _, _, t in docs:
        for line in re.split("[\n\f]", t):
            m = LINE.match(line)
            if m:
                expected.append((d, int(m.group(1)), m.group(2), int(m.group(4)),
                                 Decimal(m.group(5).replace(",", "")), Decimal(m.group(6).replace(",", ""))))
    got = [(r.document_id, r.line_no, r.item, r.quantity, r.unit_price, r.amount)
           for r in jobs.extract_line_items(spark, path).collect()]
    assert sorted(got) == sorted(expected) and expected


def test_redaction_masks_contact_data(spark):
    from folio.operators import text
    # Made-up contact details for the test.
    rows = [("d1", "Mail ana.perez@example.com or call +34 912 345 678. Acct: 246862525773", None)]
    df = spark.createDataFrame(rows, "document_id string, text string, processed_at timestamp_ntz")
    out = text.redact_documents(df).collect()[0].redacted_text
    assert "example.com" not in out and "912 345 678" not in out and "246862525773" not in out


def test_redaction_masks_labelled_phone_numbers(spark):
    from folio.operators import text
    # Made-up numbers for the test.
    phones = ["Tel: 030 1234 5678", "Phone 555-0123", "TELÉFONO: 912 345 678", "Telefon: 030/1234567", "telefone: 21 3456 7890",
              "Fax: 0301234567", "Mobile: 0170 1234567", "Tel.: +49 (0)30 1234 5678", "phone no. 1-800-555-0123"]
    others = ["Ref: 030 1234 5678", "Hotel: 030 1234 5678", "Fax: 3 pages"]
    df = spark.createDataFrame([(t, t, None) for t in phones + others],
                               "document_id string, text string, processed_at timestamp_ntz")
    out = {r.document_id: r.redacted_text for r in text.redact_documents(df).collect()}
    assert all(out[t].endswith("[PHONE]") and not any(c.isdigit() for c in out[t]) for t in phones)
    assert all(out[t] == t for t in others)


def test_redaction_masks_card_numbers_by_their_check_digit(spark):
    from folio.operators import text
    # Made-up and published test numbers: valid in several spacings, then numbers that only look like cards.
    cards = ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "5555 5555 5555 4444", "4 1 1 1 1111 1111 1111"]
    others = ["4111111111111112", "INV-0000001234", "20250101123456", "1234567890123.45", "99999999999999999999999"]
    rows = [(t, f"Paid with {t} today, {t}.", None) for t in cards + others]
    df = spark.createDataFrame(rows, "document_id string, text string, processed_at timestamp_ntz")
    out = {r.document_id: r.redacted_text for r in text.redact_documents(df).collect()}
    assert all(out[t] == "Paid with [CARD] today, [CARD]." for t in cards), out
    assert all(out[t] == f"Paid with {t} today, {t}." for t in others), out


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_language_mismatch_splits_each_text_once(spark, small_dir):
    assert _plan(jobs.language_mismatch(spark, small_dir)).count("split(") == 1


def test_redaction_takes_time_in_proportion_to_long_words(spark):
    from folio.operators import text
    long_word = "a" * 400_000
    # A made-up address behind a word without end.
    df = spark.createDataFrame([("d", f"{long_word} ana@example.com_bo@example.com", None)],
                               "document_id string, text string, processed_at timestamp_ntz")
    start = time.monotonic()
    assert text.redact_documents(df).collect()[0].redacted_text == f"{long_word} [EMAIL][EMAIL]"
    assert time.monotonic() - start < 20
