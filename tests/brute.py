"""Plain-Python versions of the text rules, used to check the Spark jobs."""

import re

import duckdb

from folio.functions.paths import LANGUAGE_CODES


def path_language(path):
    m = re.search("_(" + "|".join(LANGUAGE_CODES) + ")[_.]", path)
    return m.group(1) if m else "en"


def parsed_rows(data_dir):
    """(document_id, path, language, text) for catalogued documents with text."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT relative_path, content FROM read_parquet('{data_dir}/stage_files.parquet')
        WHERE lower(relative_path) LIKE '%.pdf'
        QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY listed_at DESC) = 1""").fetchall()
    out = []
    import hashlib
    for path, content in rows:
        if content is None or len(content) == 0:
            continue
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        doc = "DOC_" + hashlib.md5(path.encode()).hexdigest().upper()
        out.append((doc, path, path_language(path), text))
    return out


def table(data_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


def translate(text, phrases):
    """Scan left to right; at each position replace the longest bounded phrase."""
    out, i, n = [], 0, len(text)
    by_len = sorted(phrases, key=len, reverse=True)
    while i < n:
        hit = None
        for p in by_len:
            if text.startswith(p, i):
                before = text[i - 1] if i > 0 else ""
                after = text[i + len(p)] if i + len(p) < n else ""
                if not (before and before.isalnum()) and not (after and after.isalnum()):
                    hit = p
                    break
        if hit:
            out.append(phrases[hit])
            i += len(hit)
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def classify(text, cues):
    head = text[:4000].lower()
    best = None
    for label, position, words in cues:
        hits = sum(head.count(w) for w in (words or []) if w)
        key = (hits, -position)
        if best is None or key > best[0]:
            best = (key, label)
    return [best[1]] if best and best[0][0] > 0 else []


def detect(text, words):
    tokens = []
    cur = []
    for ch in text.lower():
        if ch.isalpha():
            cur.append(ch)
        else:
            if cur:
                tokens.append("".join(cur))
            cur = []
    if cur:
        tokens.append("".join(cur))
    best = ("en", 0)
    for lang in sorted(words):
        hits = sum(1 for t in tokens if t in words[lang])
        if hits > best[1]:
            best = (lang, hits)
    return best
