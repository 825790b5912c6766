import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions import fields, paths
from folio.plans import metrics

# (path, type, language): folder and name rules, letter case, rule order, root files.
PATH_CASES = [
    ("invoices/invoice_en_001.pdf", "INVOICE", "en"),
    ("INVOICES/Scan.PDF", "INVOICE", "en"),
    ("royalty/q1_pt.pdf", "ROYALTY_STATEMENT", "pt"),
    ("contracts/2024/deal_ja_7.pdf", "CONTRACT", "ja"),
    ("other/invoice_es_9.pdf", "OTHER", "es"),
    ("generated/royalty_de_005.pdf", "ROYALTY_STATEMENT", "de"),
    ("generated/contract_invoice_ko.pdf", "INVOICE", "ko"),
    ("generated/Invoice_ES_1.pdf", "OTHER", "en"),
    ("bridge_zh.pdf", "CONTRACT", "zh"),
    ("archive/bridge_ru.pdf", "OTHER", "ru"),
    ("invoice_fr_1.pdf", "OTHER", "fr"),
    ("contracts/contrato_de_licencia_es.pdf", "CONTRACT", "de"),
    ("invoices/batch_fr_2/a_es.pdf", "INVOICE", "fr"),
    ("invoices/a_it_1.pdf", "INVOICE", "en"),
]


def _py_type(p):
    top = p.split("/", 1)[0].lower()
    folders = dict(paths.FOLDER_TYPES)
    if top in folders:
        return folders[top]
    if top == "generated":
        for frag, label in paths.GENERATED_NAME_TYPES:
            if frag in p:
                return label
    return "CONTRACT" if p.startswith("bridge_") else "OTHER"


def _py_lang(p):
    m = re.search("_(" + "|".join(paths.LANGUAGE_CODES) + ")[_.]", p)
    return m.group(1) if m else "en"


def _apply(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    return df.select("p", paths.type_from_path("p").alias("t"), paths.language_from_path("p").alias("l"),
                     paths.document_id("p").alias("d")).collect()


def test_path_edge_cases(spark):
    got = {r.p: (r.t, r.l) for r in _apply(spark, [c[0] for c in PATH_CASES])}
    assert got == {p: (t, lang) for p, t, lang in PATH_CASES}
    row = _apply(spark, ["generated/invoice_en_001.pdf"])[0]
    assert row.d == "DOC_7E08F74FE62D58C167FFE15EA548097A"


segment = st.sampled_from(["invoices", "Royalty", "contracts", "OTHER", "generated", "bridge_x", "misc",
                           "invoice_", "royalty_", "contract_", "_es_", "_de.", "_zh_", "_it_", "a b", "é"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(segment, min_size=1, max_size=3).map("".join), min_size=1, max_size=3))
def test_path_rules_match_plain_python(spark, parts):
    p = "/".join(parts) + ".pdf"
    r = _apply(spark, [p])[0]
    assert (r.t, r.l) == (_py_type(p), _py_lang(p))


# (raw amount, present answers, expected amount, confidence, reason)
ROUTING = [
    ("14472.00", 6, Decimal("14472.00"), Decimal("1.00"), None),
    ("100000", 6, Decimal("100000.00"), Decimal("1.00"), None),
    ("100000.01", 6, Decimal("100000.01"), Decimal("1.00"), "High value document"),
    ("$250,000", 6, None, Decimal("1.00"), None),
    ("10", 5, Decimal("10.00"), Decimal("0.83"), None),
    ("900000", 4, Decimal("900000.00"), Decimal("0.67"), "Low confidence score"),
]


@pytest.mark.parametrize("amount,present,exp_amount,exp_conf,exp_reason", ROUTING)
def test_review_routing(spark, amount, present, exp_amount, exp_conf, exp_reason):
    names = fields.ANSWER_FIELDS
    values = {"priority_level": "HIGH", "business_category": "X", "total_amount": amount,
              "currency": "USD", "document_date": "2024-02-30", "vendor_territory": "V"}
    keep = ["total_amount"] + [n for n in names if n != "total_amount"][:present - 1]
    import json
    body = json.dumps({"response": {n: values[n] for n in names if n in keep}})
    df = spark.createDataFrame([(body,)], "response string")
    raw = fields.raw_answers(F.col("response"))
    typed = fields.typed_values(raw)
    conf = fields.confidence_score(raw)
    out = df.select(typed["total_amount"].alias("a"), typed["document_date"].alias("d"), conf.alias("c"),
                    fields.review_reason(F.lit(True), conf, typed["total_amount"]).alias("r")).collect()[0]
    assert (out.a, out.c, out.r, out.d) == (exp_amount, exp_conf, exp_reason, None)


def test_missing_enrichment_and_missing_score(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = df.select(fields.review_reason(F.lit(False), F.lit(None).cast("decimal(3,2)"), F.lit(None)).alias("a"),
                    fields.review_reason(F.lit(True), F.lit(None).cast("decimal(3,2)"), F.lit(None)).alias("b")
                    ).collect()[0]
    assert (out.a, out.b) == ("Missing classification", "Missing confidence score")


# (completion, confidence sum, scored count, review share, status)
HEALTH = [
    (95, "0.85", 1, 4.99, "Healthy"),
    (95, "0.85", 1, 5, "Warning"),
    (100, "0.84996", 1, 0, "Warning"),
    (80, "0.75", 1, 9.99, "Warning"),
    (100, "1.00", 1, 10, "Attention Required"),
    (79.99, "1.00", 1, 0, "Attention Required"),
    (None, None, 0, None, "Attention Required"),
]


@pytest.mark.parametrize("completion,total,n,share,status", HEALTH)
def test_health_status(spark, completion, total, n, share, status):
    df = spark.createDataFrame([(None if completion is None else float(completion),
                                 Decimal(total) if total else None, n,
                                 None if share is None else float(share))],
                               "c double, s decimal(10,5), n long, r double")
    got = df.select(metrics.health_status(F.col("c"), F.col("s"), F.col("n"), F.col("r")).alias("h")).collect()[0].h
    assert got == status
