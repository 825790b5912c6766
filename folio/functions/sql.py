"""The document functions as SQL functions, callable from ad-hoc SQL on any table.

Each function is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``)
whose body is a built-in expression generated from the same vocabularies
as the DataFrame jobs, so calls are inlined by the analyzer and run
JVM-side like any other expression.

    folio_parse(content BINARY)            -> struct<text, parse_error>
    folio_translate(txt STRING, lang STRING) -> STRING
    folio_detect_language(txt STRING)       -> struct<detected_language, hits>
    folio_classify(txt STRING)              -> ARRAY<STRING>
    folio_extract(txt STRING)               -> STRING (service-shaped JSON)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import extract, text


def _s(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_sql(c: str) -> str:
    s = f"cast({c} AS STRING)"
    err = (f"CASE WHEN {c} IS NULL THEN 'missing content' WHEN length({c}) = 0 THEN 'empty file' "
           f"WHEN NOT is_valid_utf8({s}) THEN 'not utf8' END")
    return f"named_struct('text', CASE WHEN ({err}) IS NULL THEN {s} END, 'parse_error', {err})"


def translate_sql(glossary_rows, t: str, lang: str) -> str:
    by_lang: dict[str, dict[str, str]] = {}
    for r in glossary_rows:
        by_lang.setdefault(r["lang"], {})[r["phrase"]] = r["english"]
    branches = []
    for code, table in sorted(by_lang.items()):
        ordered = sorted(table, key=lambda p: (-len(p), p))
        pattern = (r"(?<![\p{L}\p{N}])(?:" + "|".join(extract.regex_literal(p) for p in ordered)
                   + r")(?![\p{L}\p{N}])")
        mapping = ", ".join(f"{_s(k)}, {_s(v)}" for k, v in sorted(table.items()))
        joined = (f"array_join(zip_with(split({t}, r'{pattern}', -1), "
                  f"concat(transform(regexp_extract_all({t}, r'{pattern}', 0), m -> element_at(map({mapping}), m)), "
                  f"array('')), (p, s) -> concat(p, s)), '')")
        branches.append(f"WHEN {lang} = {_s(code)} THEN {joined}")
    if not branches:
        return t
    return "CASE " + " ".join(branches) + f" ELSE {t} END"


def classify_sql(cue_rows, t: str) -> str:
    scored = []
    for r in sorted(cue_rows, key=lambda r: r["position"]):
        hits = " + ".join(
            f"CAST((length(head) - length(replace(head, {_s(c)}, ''))) / {len(c)} AS BIGINT)"
            for c in (r["cues"] or []) if c) or "CAST(0 AS BIGINT)"
        scored.append(f"named_struct('hits', {hits}, 'rank', {-r['position']}, 'label', {_s(r['label'])})")
    best = f"greatest({', '.join(scored)})" if len(scored) > 1 else scored[0]
    labels = "CASE WHEN best.hits > 0 THEN array(best.label) ELSE CAST(array() AS ARRAY<STRING>) END"
    return extract.once_sql(f"lower(substring({t}, 1, {text.CLASSIFIER_MAX_CHARS}))", "head",
                            extract.once_sql(best, "best", labels))


def detect_sql(stop_rows, t: str) -> str:
    words: dict[str, set] = {}
    for r in stop_rows:
        words.setdefault(r["lang"], set()).add(r["word"])
    langs = sorted(words)

    def among(vocab) -> str:
        return f"x IN ({', '.join(_s(w) for w in sorted(vocab))})"

    # The text is split once, and only its stop words are compared with each list.
    found = f"filter(split(lower({t}), r'[^\\p{{L}}]+', -1), x -> x != '' AND {among(set().union(*words.values()))})"
    hits = ", ".join(f"CAST(size(filter(found, x -> {among(words[lang])})) AS BIGINT)" for lang in langs)
    winner = f"get(array({', '.join(map(_s, langs))}), CAST(array_position(hits, top) - 1 AS INT))"
    result = f"named_struct('detected_language', CASE WHEN top > 0 THEN {winner} ELSE 'en' END, 'hits', top)"
    return extract.once_sql(extract.once_sql(found, "found", f"array({hits})"), "hits",
                            extract.once_sql("array_max(hits)", "top", result))


def register_sql_functions(spark: SparkSession, glossary: DataFrame, label_cues: DataFrame,
                           stop_words: DataFrame, prefix: str = "folio_") -> list[str]:
    """Register the five document functions for this session; returns their names."""
    g = glossary.select("lang", "phrase", "english").distinct().collect()
    c = label_cues.collect()
    w = stop_words.select("lang", "word").distinct().collect()
    bodies = {
        "parse": ("content BINARY", "STRUCT<text: STRING, parse_error: STRING>", parse_sql("content")),
        "translate": ("txt STRING, lang STRING", "STRING", translate_sql(g, "txt", "lang")),
        "detect_language": ("txt STRING", "STRUCT<detected_language: STRING, hits: BIGINT>", detect_sql(w, "txt")),
        "classify": ("txt STRING", "ARRAY<STRING>", classify_sql(c, "txt")),
        "extract": ("txt STRING", "STRING",
                    f"to_json(named_struct('response', {extract.extraction_sql('txt')}))"),
    }
    names = []
    for name, (params, returns, body) in bodies.items():
        fn = prefix + name
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}({params}) RETURNS {returns} RETURN {body}")
        names.append(fn)
    return names
