"""Text jobs: glossary translation, cue-word classification, language
detection, token counts, printed line items and personal-data masking.

The default backends are rule-based and run entirely as JVM-side column
expressions (regex, arrays, higher-order functions), so they stay inside
whole-stage code generation.  The small, fixed vocabularies that drive them
(glossary, label cues, stop words) do not grow with the documents; they are
read once and compiled into expressions.  Each job also accepts a user
function of the text column to replace the rule backend.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.phrases import Phrases
from folio.operators import parse

CLASSIFIER_MAX_CHARS = 4000
TARGET_LANGUAGE = "en"

INVOICE_NUMBER = r"INV-[0-9]{10}(?![0-9])"
STATEMENT_NUMBER = r"RS-[0-9]{10}(?![0-9])"


def _quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# --- translation --------------------------------------------------------------

def glossary_pattern(phrases: list[str]) -> str:
    """Leftmost-longest alternation of whole phrases not touching letters or digits."""
    ordered = sorted(set(phrases), key=lambda p: (-len(p), p))
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(_quote(p) for p in ordered) + r")(?![\p{L}\p{N}])"


MAX_PATTERN_PHRASES = 1000  # a regular expression tries every phrase at every position


def _lookup_translator(by_lang: dict[str, dict[str, str]]) -> Callable[[Column, Column], Column]:
    """``f(text, lang)`` for large glossaries: looks phrases up by their first word."""
    built: dict[str, Phrases] = {}

    @F.pandas_udf("string")
    def translate(texts: pd.Series, langs: pd.Series) -> pd.Series:
        def one(text, lang):
            if text is None or lang not in by_lang:
                return text
            if lang not in built:
                built[lang] = Phrases(by_lang[lang])
            return built[lang].replace(text, by_lang[lang].__getitem__)[0]
        return pd.Series([one(text, lang) for text, lang in zip(texts, langs)], dtype=object)

    return translate


def glossary_translator(glossary: DataFrame,
                        max_pattern_phrases: int = MAX_PATTERN_PHRASES) -> Callable[[Column, Column], Column]:
    """Build ``f(text, lang) -> translated text`` from a (lang, phrase, english) table.

    Small glossaries become a column expression. Larger ones are looked up
    phrase by phrase, which takes the same time for any number of phrases.
    """
    rows = glossary.select("lang", "phrase", "english").distinct().collect()
    by_lang: dict[str, dict[str, str]] = {}
    for r in rows:
        by_lang.setdefault(r["lang"], {})[r["phrase"]] = r["english"]
    if len(rows) > max_pattern_phrases:
        return _lookup_translator(by_lang)

    def translate(text: Column, lang: Column) -> Column:
        expr = None
        for code, table in sorted(by_lang.items()):
            pattern = glossary_pattern(list(table))
            mapping = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
            pieces = F.split(text, pattern, -1)
            found = F.regexp_extract_all(text, F.lit(pattern), 0)
            swaps = F.concat(F.transform(found, lambda m: F.element_at(mapping, m)), F.array(F.lit("")))
            joined = F.array_join(F.zip_with(pieces, swaps, lambda p, s: F.concat(p, s)), "")
            cond = lang == F.lit(code)
            expr = F.when(cond, joined) if expr is None else expr.when(cond, joined)
        return text if expr is None else expr.otherwise(text)

    return translate


def translate_documents(parsed: DataFrame, translator: Callable[[Column, Column], Column]) -> DataFrame:
    """Translated table: non-English documents with text, both texts kept."""
    rows = parsed.where(F.col("text").isNotNull() & (F.col("original_language") != TARGET_LANGUAGE))
    return rows.select(
        "document_id",
        F.col("original_language").alias("source_language"),
        F.lit(TARGET_LANGUAGE).alias("target_language"),
        F.col("text").alias("source_text"),
        translator(F.col("text"), F.col("original_language")).alias("translated_text"),
        F.col("processed_at").alias("translated_at"),
    )


def with_translation(parsed: DataFrame, translator) -> DataFrame:
    """Parsed rows plus ``translated_text`` (NULL for English or text-less rows)."""
    eligible = F.col("text").isNotNull() & (F.col("original_language") != TARGET_LANGUAGE)
    return parsed.withColumn(
        "translated_text", F.when(eligible, translator(F.col("text"), F.col("original_language"))))


# --- classification -------------------------------------------------------------

def occurrences(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    return F.regexp_count(text, F.lit(_quote(needle))).cast("bigint")


def cue_classifier(label_cues: DataFrame, max_chars: int | None = CLASSIFIER_MAX_CHARS) -> Callable[[Column], Column]:
    """Build ``f(text) -> array<string>``: the label with most cue hits, else empty.

    Cues are sought in the first ``max_chars`` characters, or in the whole text if that is None.
    """
    rows = sorted(label_cues.collect(), key=lambda r: r["position"])

    def classify(text: Column) -> Column:
        head = F.lower(text if max_chars is None else F.substring(text, 1, max_chars))
        scored = []
        for r in rows:
            hits = F.lit(0).cast("bigint")
            for cue in (r["cues"] or []):
                if cue:
                    hits = hits + occurrences(head, cue)
            scored.append(F.struct(hits.alias("hits"), F.lit(-r["position"]).alias("rank"),
                                   F.lit(r["label"]).alias("label")))
        if not scored:
            return F.array().cast("array<string>")
        best = F.greatest(*scored) if len(scored) > 1 else scored[0]
        return F.when(best["hits"] > 0, F.array(best["label"])).otherwise(F.array().cast("array<string>"))

    return classify


def classify_documents(parsed: DataFrame, translator, classifier: Callable[[Column], Column]) -> DataFrame:
    rows = with_translation(parsed.where(F.col("text").isNotNull()), translator)
    labels = classifier(F.coalesce(F.col("translated_text"), F.col("text")))
    return rows.select("document_id", labels.alias("labels"), F.col("document_type").alias("path_type")).select(
        "document_id", "labels",
        F.coalesce(F.get(F.col("labels"), 0), F.col("path_type")).alias("document_type"))


# --- language detection ---------------------------------------------------------

def letter_tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+", -1), lambda t: t != F.lit(""))


def stop_word_detector(stop_words: DataFrame) -> Callable[[Column], Column]:
    """Build ``f(text) -> struct(detected_language, hits)`` from (lang, word) lists."""
    rows = stop_words.select("lang", "word").distinct().collect()
    words: dict[str, list[str]] = {}
    for r in rows:
        words.setdefault(r["lang"], []).append(r["word"])
    langs = sorted(words)
    if not langs:
        return lambda text: F.struct(F.lit(TARGET_LANGUAGE).alias("detected_language"), F.lit(0).cast("bigint").alias("hits"))
    listed = sorted({word for vocab in words.values() for word in vocab})

    def best(hits: Column, top: Column) -> Column:
        first = F.get(F.array(*map(F.lit, langs)), (F.array_position(hits, top) - 1).cast("int"))
        return F.struct(F.when(top > 0, first).otherwise(F.lit(TARGET_LANGUAGE)).alias("detected_language"),
                        top.alias("hits"))

    def detect(text: Column) -> Column:
        # The text is split once, and only its stop words are compared with each list.
        found = F.filter(letter_tokens(text), lambda tok: tok.isin(listed))
        hits = once(found, lambda tokens: F.array(*[
            F.size(F.filter(tokens, lambda tok: tok.isin(words[lang]))).cast("bigint") for lang in langs]))
        return once(hits, lambda n: once(F.array_max(n), lambda top: best(n, top)))

    return detect


def detect_language(parsed: DataFrame, detector: Callable[[Column], Column]) -> DataFrame:
    rows = parsed.where(F.col("text").isNotNull())
    return rows.select("document_id", detector(F.col("text")).alias("d")).select(
        "document_id", "d.detected_language", "d.hits")


def language_mismatch(parsed: DataFrame, detector) -> DataFrame:
    # Exploded from an array of one, so that the filter reads the result instead of detecting again.
    rows = parsed.where(F.col("text").isNotNull()).select(
        "document_id", "file_path", "original_language", F.explode(F.array(detector(F.col("text")))).alias("d"))
    return (rows.where((F.col("d.hits") > 0) & (F.col("original_language") != F.col("d.detected_language")))
            .select("document_id", "file_path", "original_language",
                    F.col("d.detected_language").alias("detected_language")))


# --- token counts ---------------------------------------------------------------

def token_count(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_count(text, F.lit(r"(?U)\S+")).cast("bigint")


def token_usage(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(F.col("text").isNotNull())
    return (rows.groupBy("document_type", "original_language")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.sum(token_count(F.col("text"))).alias("tokens"),
                 F.sum(token_count(F.substring(F.col("text"), 1, CLASSIFIER_MAX_CHARS))).alias("classifier_tokens")))


# --- printed line items ---------------------------------------------------------

_MONEY = r"-?[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2}"
LINE_ITEM = (r"(?<![^\n\f])([0-9]+)\. ([^\n\f]*) \[([^\]\n\f]*)\] \| (-?[0-9]+) \| \$(" + _MONEY
             + r") \| \$(" + _MONEY + r")(?![^\n\f])")


def item_lines(text: Column) -> Column:
    """The printed item lines ``N. item [code] | qty | $price | $amount`` of a text."""
    return F.regexp_extract_all(text, F.lit(LINE_ITEM), 0)


def extract_line_items(parsed: DataFrame) -> DataFrame:
    """One row per printed item line."""
    return split_item_lines(parsed.select("document_id", item_lines(F.col("text")).alias("item_lines")))


def split_item_lines(docs: DataFrame) -> DataFrame:
    """One row per entry of ``item_lines`` with its typed parts and the other columns of ``docs``."""
    kept = [c for c in docs.columns if c != "item_lines"]
    lines = docs.select(*kept, F.explode("item_lines").alias("line"))

    def part(i):
        return F.regexp_extract("line", LINE_ITEM, i)

    return lines.select(
        *kept,
        part(1).try_cast("int").alias("line_no"),
        part(2).alias("item"),
        part(4).try_cast("int").alias("quantity"),
        F.replace(part(5), F.lit(","), F.lit("")).try_cast("decimal(12,2)").alias("unit_price"),
        F.replace(part(6), F.lit(","), F.lit("")).try_cast("decimal(18,2)").alias("amount"),
    )


def first_number(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 0), F.lit(""))


# --- personal data masking -------------------------------------------------------

# Patterns masked by the default redactor, in order: e-mail addresses,
# IBAN-like account numbers, card-like digit groups, phone numbers (after a phone
# label, or with a plus sign or brackets, which document references lack), and the
# long digit runs printed as account references.
PHONE_LABEL = r"(?i:\b(?:(?:tele)?phone|tel|telefon|tel[eéÉ]fono|telefone|fax|mobile)(?: (?:number|no))?\.?\s{0,2}:?\s{0,3})"
# Cheap conditions come first: a pattern is tried at every character of a text.
LABELLED_PHONE = (rf"(?=\+?(?:[ ()./-]{{0,3}}[0-9]){{6}})(?<={PHONE_LABEL})"
                  r"\+?\(?[0-9]++\)?(?:[ ./-]{0,2}+\(?[0-9]++\)?){0,5}(?!\w)")
REDACTIONS = [
    ("[EMAIL]", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("[IBAN]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("[CARD]", r"\b(?:[0-9]{4}[ -]){3}[0-9]{4}\b"),
    ("[PHONE]", LABELLED_PHONE + r"|(?<![\w-])(?:\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?|\([0-9]{2,4}\))[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    ("[ACCOUNT]", r"(?i)(?=[0-9]{6})(?<=acct: )[0-9]{6,}"),
]


# Card numbers in any spacing: 13 to 19 digits, of which the last one checks the others.
CARD_DIGITS = r"(?<![0-9.,-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9-]|[.,][0-9])"


def mask_card_numbers(text: Column) -> Column:
    """``text`` with every number that has the length and the check digit of a payment card replaced by ``[CARD]``."""
    valid = lambda number: F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))
    shown = F.transform(F.regexp_extract_all(text, F.lit(CARD_DIGITS), F.lit(0)),
                        lambda number: F.when(valid(number), F.lit("[CARD]")).otherwise(number))
    # There is one piece more than there are numbers.
    masked = F.array_join(F.zip_with(F.split(text, CARD_DIGITS, -1), F.concat(shown, F.array(F.lit(""))),
                                      lambda piece, number: F.concat(piece, number)), "")
    return F.when(text.rlike(CARD_DIGITS), masked).otherwise(text)


def redactor(text: Column) -> Column:
    out = mask_card_numbers(text)
    for token, pattern in REDACTIONS:
        out = F.regexp_replace(out, pattern, token)
    return out


def redact_documents(parsed: DataFrame, mask: Callable[[Column], Column] = redactor) -> DataFrame:
    rows = parsed.where(F.col("text").isNotNull())
    return rows.select("document_id", mask(F.col("text")).alias("redacted_text"), "processed_at")
