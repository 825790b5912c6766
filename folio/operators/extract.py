"""Rule-based answers to the six extraction questions, from a document's own text.

This is the offline default for the classification/extraction service: it
recognises the printed layouts of invoices, royalty statements and
licensing agreements in English, Spanish, German and Portuguese, and
returns answers in the service's JSON shape, so its output can replace the
recorded answers in enrichment.  The rules are one SQL expression over the
text, shared by the DataFrame job and the ad-hoc SQL function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Titles printed on the first line, per document type (en, es, de, pt).
TITLES = {
    "INVOICE": ["INVOICE", "FACTURA", "RECHNUNG", "FATURA"],
    "ROYALTY_STATEMENT": ["ROYALTY STATEMENT", "DECLARACION DE REGALIAS", "LIZENZGEBUEHRENABRECHNUNG",
                          "DEMONSTRATIVO DE ROYALTIES"],
    "CONTRACT": ["LICENSING AGREEMENT", "ACUERDO DE LICENCIA", "LIZENZVEREINBARUNG", "CONTRATO DE LICENCIAMENTO"],
}
# Business category answered for each type; anything else is GENERAL.
CATEGORIES = {"INVOICE": "ACCOUNTS_PAYABLE", "ROYALTY_STATEMENT": "RIGHTS_MANAGEMENT",
              "CONTRACT": "LEGAL_COMPLIANCE"}
# Labels of the line holding the document total (en, es, de, pt).
TOTAL_LABELS = [
    "Grand Total", "Total General", "Gesamtbetrag", "Total Geral",
    "Total Royalties Due", "Total de Regalias Adeudadas", "Gesamte faellige Lizenzgebuehren",
    "Total de Royalties Devidos",
    "Consideration", "Contraprestacion", "Gegenleistung", "Contraprestacao",
]
# Labels of the primary date: royalty payment date and contract effective date.
DATE_LABELS = [
    "Payment Date", "Fecha de Pago", "Zahlungsdatum", "Data de Pagamento",
    "Effective Date", "Fecha de Vigencia", "Wirksamkeitsdatum", "Data de Vigencia",
]
# Labels of the counterparty: royalty payee and contract licensor.
PARTY_LABELS = [
    "Payee", "Beneficiario", "Zahlungsempfaenger",
    "Party A (Licensor)", "Parte A (Licenciante)", "Partei A (Lizenzgeber)", "Parte A (Licenciador)",
]
# Words that mark an urgent document.
URGENCY_WORDS = ["URGENT", "URGENTE", "DRINGEND"]
HIGH_VALUE = 100000


def regex_literal(s: str) -> str:
    """A regex matching ``s`` literally, using only letters, digits, spaces and escapes."""
    return "".join(ch if ch.isalnum() or ch == " " else "\\x{%x}" % ord(ch) for ch in s)


def _alt(words) -> str:
    return "(?:" + "|".join(regex_literal(w) for w in words) + ")"


_LINE_START = r"(?<![^\n\f])"


def once_sql(value: str, name: str, use: str) -> str:
    """SQL for ``use``, in which ``name`` stands for ``value``, computed a single time."""
    return f"get(transform(array({value}), {name} -> {use}), 0)"


def extraction_sql(t: str) -> str:
    """SQL expression (over text expression ``t``) returning the six raw answers as a struct."""
    title = f"regexp_extract({t}, r'^([^\\n\\f]*)', 1)"
    type_case = " ".join(f"WHEN title IN ({', '.join(repr(x) for x in words)}) THEN '{label}'"
                         for label, words in TITLES.items())
    amount_re = _LINE_START + _alt(TOTAL_LABELS) + r": \$([0-9][0-9,]*(?:\.[0-9]+)?)(?: ([A-Z]{3}))?"
    total = f"regexp_extract({t}, r'{amount_re}', 0)"
    amount = f"nullif(replace(regexp_extract(total, r'{amount_re}', 1), ',', ''), '')"
    currency = f"nullif(regexp_extract(total, r'{amount_re}', 2), '')"
    inv_date = f"nullif(regexp_extract({t}, r'INV-[0-9]{{10}}[^\\n\\f]*?: ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')"
    labelled_date = (f"nullif(regexp_extract({t}, r'{_LINE_START}{_alt(DATE_LABELS)}: "
                     f"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')")
    issuer_re = ("^" + _alt(TITLES["INVOICE"]) + r"[\n\f](?:" + _alt(URGENCY_WORDS) + r"[^\n\f]*[\n\f])?([^\n\f]*)")
    issuer = f"nullif(trim(regexp_extract({t}, r'{issuer_re}', 1)), '')"
    party = f"nullif(trim(regexp_extract({t}, r'{_LINE_START}{_alt(PARTY_LABELS)}: ([^\\n\\f]*)', 1)), '')"
    urgent = f"regexp_like({t}, r'{_LINE_START}{_alt(URGENCY_WORDS)}\\b')"
    category = ("CASE " + " ".join(f"WHEN doc_type = '{k}' THEN '{v}'" for k, v in CATEGORIES.items())
                + " ELSE 'GENERAL' END")
    priority = (f"CASE WHEN {urgent} OR try_cast(amount AS DECIMAL(18,2)) > {HIGH_VALUE} THEN 'HIGH' "
                f"WHEN amount IS NOT NULL THEN 'MEDIUM' ELSE 'LOW' END")
    date = f"CASE doc_type WHEN 'INVOICE' THEN {inv_date} ELSE {labelled_date} END"
    vendor = f"CASE doc_type WHEN 'INVOICE' THEN {issuer} ELSE {party} END"
    answers = (f"named_struct('priority_level', {priority}, 'business_category', {category}, "
               f"'total_amount', amount, 'currency', CASE WHEN amount IS NOT NULL THEN {currency} END, "
               f"'document_date', {date}, 'vendor_territory', {vendor})")
    return once_sql(once_sql(title, "title", f"CASE {type_case} END"), "doc_type",
                    once_sql(total, "total", once_sql(amount, "amount", answers)))


def extract_fields(parsed: DataFrame) -> DataFrame:
    """Answers per document with text: six raw fields and the service-shaped JSON response."""
    rows = parsed.where(F.col("text").isNotNull()).select("document_id", "text")
    answers = rows.select("document_id", F.expr(extraction_sql("text")).alias("a"))
    return answers.select(
        "document_id", "a.*",
        F.to_json(F.struct(F.col("a").alias("response"))).alias("response"))


def answers_from_rules(docs: DataFrame, classifier_labels: DataFrame) -> DataFrame:
    """Answer rows (document_id, file_md5, labels, response) that can replace the recorded log."""
    ex = extract_fields(docs)
    return (docs.where(F.col("text").isNotNull()).select("document_id", "file_md5")
            .join(ex.select("document_id", "response"), "document_id")
            .join(classifier_labels.select("document_id", "labels"), "document_id"))
