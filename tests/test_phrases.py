"""Phrase replacement against plain regular expressions, and its uses in masking and translation."""

import random
import re
import time
from folio.operators import party_names, text
from folio.plans import jobs


def by_pattern(phrases, given):
    """The same by one case-insensitive pattern, longest phrase first."""
    ordered = sorted({" ".join(p.split()) for p in phrases} - {""}, key=len, reverse=True)
    either = "|".join(r"\s+".join(re.escape(w) for w in p.split(" ")) for p in ordered)
    return re.subn(rf"(?<![^\W_])(?:{either})(?![^\W_])", "[NAME]", given, flags=re.IGNORECASE)


def test_masks_names_sent_or_joined(spark):
    docs = spark.createDataFrame([
        ("1", "Pay ACME\n Ltd, not Acme Ltda or xAcme Ltd. Öre AB", None), ("2", "", "acme ltd"), ("3", None, "none"),
        ("4", "Acme Ltd Group; Acme Ltd", "ÖRE ab")], "document_id string, text string, translated_text string")
    billed = spark.createDataFrame([(" Acme Ltd ",), ("Acme Ltd Group",), ("öre AB",), (None,), ("  ",)], "issuer string")
    names = party_names.known_names((billed, "issuer"))
    want = [("1", "Pay [NAME], not Acme Ltda or xAcme Ltd. [NAME]", None, 2), ("2", "", "[NAME]", 0), ("3", None, "none", 0),
            ("4", "[NAME]; [NAME]", "[NAME]", 2)]
    for limit in (party_names.MAX_SENT_CHARS, 0):
        got = party_names.mask_party_names(docs, names, limit)
        assert sorted(map(tuple, got.collect())) == want
    assert party_names.mask_party_names(docs, names.limit(0)).where("names > 0").count() == 0


def test_job_leaves_no_party_name(spark, small_dir):
    rows = jobs.mask_party_names(spark, small_dir)
    issuers = [r[0] for r in spark.read.parquet(f"{small_dir}/invoice_lines.parquet").select("issuer").distinct().collect() if r[0]]
    texts = [r["masked_text"] for r in rows.collect()]
    assert sum("[NAME]" in t for t in texts) > 50 and not any(f"\n{name.strip()}\n" in t for t in texts for name in issuers if name.strip())


def test_large_glossaries_translate_alike(spark, small_dir):
    glossary = spark.read.parquet(f"{small_dir}/glossary.parquet")
    docs = jobs.parse_documents(spark, small_dir)
    small, large = text.glossary_translator(glossary), text.glossary_translator(glossary, max_pattern_phrases=0)
    assert text.translate_documents(docs, small).exceptAll(text.translate_documents(docs, large)).isEmpty()
