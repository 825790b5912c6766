"""Find credentials in texts and drop the false alarms.

A pattern finds candidates: long runs of characters with a digit, and values
assigned to words such as *password*. A random forest, trained on findings that
people have labelled, then decides by the candidate's length, its changes
between kinds of characters, how much of it is dictionary words, the path of
the document and the neighbouring words. The forest is turned into an SQL
expression, so each document is scanned and masked where it lies, with built-in
functions only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A name with such a word in it, as in DB_PASSWORD, clientSecret or secret_key. Forty and more letters and digits
# right before "=" are a padded value, not a name.
ASSIGNED = (r"""(?<![A-Za-z0-9+/_-])(?![A-Za-z0-9+/]{40,}=)[A-Za-z0-9+/_-]*"""
            r"""(?i:token(?!i[sz])|secret(?!ar)|password|passwd|pwd|api[_-]?key|access[_-]?key)[A-Za-z0-9_-]{0,64}"""
            r"""["']?\s{0,3}[=:]\s{0,3}["']?""")
# What else announces a credential: a user name in an address, an authorization header, the first line of a private key.
LEAD = (f"(?:{ASSIGNED}"
        r"""|(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{0,20}://[^\s:/@"']{0,64}:(?=[^\s/@"']{4,256}(?:@|$))"""
        r"""|\b(?i:bearer)\s{1,3}(?=[A-Za-z0-9._~+/=-]{16})"""
        r"""|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)""")
VALUE = (r"""(?:(?<=-----)[A-Za-z0-9+/=\s]{16,}|(?<=:)[^\s/@"']{4,256}(?=@|$)|(?<=")[^"\s]{8,}(?="|$)|(?<=')[^'\s]{8,}(?='|$)"""
         r"""|[^\s"',;<>]{8,})""")
CANDIDATE = (LEAD + VALUE + "|"
             r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
# Words that placeholders, file names and code identifiers are made of.
DICTIONARY = ["access", "admin", "api", "app", "article", "asset", "build", "bundle", "cache", "change", "client",
              "config", "content", "data", "default", "demo", "doc", "dummy", "example", "file", "global", "here",
              "image", "index", "insert", "key", "local", "login", "main", "module", "my", "name", "null", "number",
              "order", "page", "password", "path", "placeholder", "prod", "project", "release", "replace", "sample",
              "script", "secret", "server", "session", "some", "static", "string", "style", "system", "table", "temp",
              "test", "the", "this", "token", "undefined", "update", "user", "value", "version", "xxxx", "your"]
SAFE_PATH = r"(?i)(^|[/_.-])(tests?|examples?|docs?|samples?|fixtures?|mocks?|vendor|lock)([/_.-]|$)"
# Beginnings that services give their keys.
KEY_PREFIX = r"^(gh[a-z]_|github_pat_|glpat-|sk[-_]|pk_live_|AKIA|ASIA|AIza|xox[a-z]-|npm_|hf_|eyJ)"
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|bearer|private.key|auth(?!or))[A-Za-z0-9_-]{0,64}[^A-Za-z0-9]{0,12}$"
OTHER_WORDS = r"(?i)\b(commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|card|phone|order|invoice|id)[^A-Za-z0-9]{0,12}$"
MASK = "[SECRET]"


def candidate_features(path: Column, before: Column, value: Column, after: Column) -> Column:
    """The forest's inputs for one candidate, as an array of doubles."""
    length = F.length(value)
    share = lambda pattern: (length - F.length(F.regexp_replace(value, pattern, ""))) / length
    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern).cast("double"), F.lit(0.0))
    return F.array(*[f.cast("double") for f in (
        length,
        (runs - 1) / length,
        share(f"(?i){'|'.join(DICTIONARY)}"),
        share("[0-9]"),
        share(r"[./(){}$\[\]]"),
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(32)),
        flag(path, SAFE_PATH),
        flag(before, SECRET_WORDS),
        flag(before, OTHER_WORDS),
        flag(after, "^[\"']"),
        flag(value, KEY_PREFIX),
        flag(before, r"://[^\s:/@]*:$"),
    )])


def train_secret_forest(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5) -> list:
    """Train on labelled findings ``(path, before, value, after, is_secret)``.

    ``before`` and ``after`` are the neighbouring texts. Rows without a value
    or a label are skipped. The result is a list of trees, each a number or
    ``(feature, threshold, left, right)``.
    """
    rows = findings.where("length(value) > 0 AND is_secret IS NOT NULL").select(
        array_to_vector(candidate_features(F.col("path"), F.col("before"), F.col("value"), F.col("after"))).alias("features"),
        F.col("is_secret").cast("double").alias("label"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
    return [_read_tree(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees]


def _read_tree(lines):
    line = next(lines)
    if "Predict" in line:
        return float(line.rsplit(" ", 1)[1])
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _read_tree(lines)
    next(lines)  # the matching "Else"
    return int(feature), float(threshold), left, _read_tree(lines)


def _vote(tree, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, left, right = tree
    return F.when(features[feature] <= threshold, _vote(left, features)).otherwise(_vote(right, features))


def scan_text(text: Column, path: Column, forest: list) -> Column:
    """Pieces of ``text`` between candidates and the judged candidates: ``struct<pieces, found>``.

    ``found`` has for each candidate what precedes its value in the match, the
    value and the share of trees that call it a secret.
    """
    def measured(c: Column) -> Column:
        lead = F.regexp_extract(c["match"], f"^({LEAD}){VALUE}$", 1)
        value = F.substring(c["match"], F.length(lead) + 1, F.length(c["match"]))
        near = F.concat(F.substring(c["before"], -40, 40), lead)
        return F.struct(lead.alias("lead"), value.alias("value"),
                        candidate_features(path, near, value, F.substring(c["after"], 1, 20)).alias("features"))

    def judged(c: Column) -> Column:
        votes = sum((_vote(tree, c["features"]) for tree in forest), F.lit(0.0))
        return F.struct(c["lead"].alias("lead"), c["value"].alias("value"), (votes / len(forest)).alias("score"))

    def scanned(pieces: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
        beside = F.arrays_zip(matches.alias("match"), F.slice(pieces, 1, F.size(pieces) - 1).alias("before"),
                              F.slice(pieces, 2, F.size(pieces)).alias("after"))
        return F.struct(pieces.alias("pieces"), F.transform(F.transform(beside, measured), judged).alias("found"))

    return _once(F.split(text, CANDIDATE, -1), scanned)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever function ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running_totals(steps: Column, block: int = 256) -> Column:
    """The sum of ``gap + size`` before each of ``steps`` plus its own gap: in blocks, so that long arrays take linear time."""
    def within(part: Column) -> Column:
        return F.aggregate(part, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["size"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + s["gap"])).alias("starts")))

    blocks = _once(steps, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / block).cast("int")), lambda k: within(F.slice(all_, k * block + 1, F.lit(block)))))
    before = lambda parts: F.aggregate(parts, F.array(F.lit(0)), lambda acc, p: F.concat(acc, F.array(F.element_at(acc, -1) + p["at"])))
    return _once(blocks, lambda parts: F.flatten(F.zip_with(parts, F.slice(before(parts), 1, F.size(parts)), lambda part, at: F.transform(
        part["starts"], lambda start: start + at))))


def find_secrets(docs: DataFrame, forest: list, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """One row per candidate: ``doc_id, path, start, length, value_sha256, score, is_secret``.

    ``start`` counts characters from 0. The value itself is not returned, only
    its hash. NULL and empty texts have no candidates; a NULL path tells
    nothing; repeated rows are reported as often as they occur.
    """
    scanned = (docs.where(F.col("text").rlike(CANDIDATE))
               .select("doc_id", F.col(path).cast("string").alias("path"),
                       scan_text(F.col("text"), F.col(path).cast("string"), forest).alias("scan")))
    size = lambda f: F.length(f["lead"]) + F.length(f["value"])
    # Where each match starts: the lengths of all pieces and matches before it.
    steps = F.zip_with(F.slice("scan.pieces", 1, F.size("scan.found")), "scan.found",
                       lambda piece, f: F.struct(F.length(piece).alias("gap"), size(f).alias("size")))
    starts = _running_totals(steps)
    rows = scanned.select("doc_id", "path", F.explode(F.arrays_zip(F.col("scan.found").alias("f"), starts.alias("s"))).alias("c"))
    return rows.select("doc_id", "path", (F.col("c.s") + F.length("c.f.lead")).cast("long").alias("start"),
                       F.length("c.f.value").cast("long").alias("length"), F.sha2("c.f.value", 256).alias("value_sha256"),
                       F.col("c.f.score").alias("score"), (F.col("c.f.score") >= threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame, forest: list, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; other text is unchanged."""
    scan = scan_text(F.col("text"), F.col(path).cast("string"), forest)
    shown = F.transform("_scan.found", lambda f: F.concat(
        f["lead"], F.when(f["score"] >= threshold, F.lit(MASK)).otherwise(f["value"])))
    whole = F.concat(F.array_join(F.zip_with(F.slice("_scan.pieces", 1, F.size("_scan.found")), shown,
                                           lambda piece, match: F.concat(piece, match)), ""),
                     F.element_at("_scan.pieces", -1))
    marked = docs.withColumn("_scan", F.when(F.col("text").rlike(CANDIDATE), scan))
    return marked.withColumn("text", F.when(F.col("_scan").isNull(), F.col("text")).otherwise(whole)).select(*docs.columns)
