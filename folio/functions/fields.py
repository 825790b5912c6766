"""Typing of the classification/extraction service's raw answers.

The service answers six questions per document as a JSON text
``{"response": {...}}``.  A field counts as *present* when the response
parses, holds a ``response`` object, and that object has the key with a
non-null value.  Typed values are derived from present raw strings; a value
that cannot be typed becomes NULL but still counts as present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six questions asked about every document, in answer order.
ANSWER_FIELDS = [
    "priority_level",
    "business_category",
    "total_amount",
    "currency",
    "document_date",
    "vendor_territory",
]

DEFAULT_CURRENCY = "USD"
REVIEW_CONFIDENCE_FLOOR = "0.80"
HIGH_VALUE_AMOUNT = 100000

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An amount written as a JSON number with an exponent, which is not plain.
EXPONENT_AMOUNT = r'"total_amount"\s*:\s*-?[0-9.]+[eE]'
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_response(response) -> Column:
    """The ``response`` member of the JSON text as a VARIANT; NULL if unusable.

    The text is parsed as the member of an object, because the parser would
    ignore anything that follows a complete value.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"answer":'), _col(response), F.lit("}")))
    return F.try_variant_get(whole, "$.answer.response", "variant")


def has_response_object(response) -> Column:
    """True when the text is valid JSON holding a ``response`` object."""
    inner = parsed_response(response)
    return F.coalesce(F.to_json(inner).startswith("{"), F.lit(False))


def raw_answers_from(inner) -> Column:
    """Struct of the six raw answers from a parsed ``response`` VARIANT."""
    inner = _col(inner)
    fields = []
    for name in ANSWER_FIELDS:
        value = F.try_variant_get(inner, f"$.{name}", "variant")
        present = value.isNotNull() & ~F.is_variant_null(value)
        text = F.coalesce(F.try_variant_get(value, "$", "string"), F.to_json(value))
        fields.append(F.when(present, text).alias(name))
    return F.struct(*fields)


def raw_answers(response) -> Column:
    """Struct of the six raw answers as strings (NULL when absent or JSON null)."""
    return raw_answers_from(parsed_response(response))


def with_typed_answers(df, response: str = "response", prefix: str = ""):
    """Add raw answers, typed fields and confidence, parsing each response once.

    The parse is its own projection so that the many readers of its result
    refer to one computed value instead of repeating the parse. The raw
    answers are exploded from an array of one, because filters on typed
    values would otherwise move below the parse and repeat it for each use.
    """
    parsed = df.withColumn("_inner", parsed_response(F.col(response)))
    answered = parsed.withColumn("_raw", raw_answers_from(F.col("_inner")))
    with_raw = answered.select("*", F.explode(F.array("_raw")).alias(prefix + "raw")).drop("_inner", "_raw")
    raw = F.col(prefix + "raw")
    typed = typed_values(raw)
    typed["total_amount"] = F.when(~F.col(response).rlike(EXPONENT_AMOUNT), typed["total_amount"])
    return with_raw.select(
        "*",
        *[c.alias(prefix + n) for n, c in typed.items()],
        confidence_score(raw).alias(prefix + "confidence"))


def present_count(raw) -> Column:
    r = _col(raw)
    total = F.lit(0)
    for name in ANSWER_FIELDS:
        total = total + r[name].isNotNull().cast("int")
    return total


def confidence_score(raw) -> Column:
    """Share of present raw answers, rounded to two places, DECIMAL(3,2)."""
    share = present_count(raw).cast("decimal(10,0)") / F.lit(6).cast("decimal(10,0)")
    return F.round(share, 2).cast("decimal(3,2)")


def typed_amount(raw_amount) -> Column:
    a = _col(raw_amount)
    return F.when(a.rlike(PLAIN_NUMBER), a.try_cast("decimal(18,2)"))


def typed_date(raw_date) -> Column:
    d = _col(raw_date)
    return F.when(d.rlike(ISO_DATE), F.try_to_date(d, "yyyy-MM-dd"))


def typed_values(raw) -> dict[str, Column]:
    """The six typed values by field name (unaliased)."""
    r = _col(raw)
    return {
        "priority_level": r["priority_level"],
        "business_category": r["business_category"],
        "total_amount": typed_amount(r["total_amount"]),
        "currency": F.coalesce(r["currency"], F.lit(DEFAULT_CURRENCY)),
        "document_date": typed_date(r["document_date"]),
        "vendor_territory": r["vendor_territory"],
    }


def resolved_type(labels, path_type) -> Column:
    """First classifier label when there is one, else the path-derived type."""
    lab = _col(labels)
    return F.when(F.coalesce(F.size(lab), F.lit(0)) > 0, F.get(lab, 0)).otherwise(_col(path_type))


def review_reason(has_enrichment, confidence, amount) -> Column:
    """First matching review rule; NULL when no review is needed."""
    conf = _col(confidence)
    return (F.when(~_col(has_enrichment), F.lit("Missing classification"))
            .when(conf.isNull(), F.lit("Missing confidence score"))
            .when(conf < F.lit(REVIEW_CONFIDENCE_FLOOR).cast("decimal(3,2)"), F.lit("Low confidence score"))
            .when(_col(amount) > F.lit(HIGH_VALUE_AMOUNT), F.lit("High value document")))


# Confidence quality bands, best first: (name, lower bound inclusive).
CONFIDENCE_BANDS = [("Excellent", "0.90"), ("Good", "0.85"), ("Fair", "0.80")]


def confidence_band(score) -> Column:
    s = _col(score)
    expr = F.when(s.isNull(), F.lit("None"))
    for name, floor in CONFIDENCE_BANDS:
        expr = expr.when(s >= F.lit(floor).cast("decimal(3,2)"), F.lit(name))
    return expr.otherwise(F.lit("Low"))
