"""Values derived from a file's path under the document folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language codes recognised in file names, e.g. ``invoice_es_0001.pdf``.
LANGUAGE_CODES = ["en", "es", "de", "pt", "ru", "zh", "fr", "ja", "ko"]

# Top folder (compared ignoring case) to document type.
FOLDER_TYPES = [
    ("invoices", "INVOICE"),
    ("royalty", "ROYALTY_STATEMENT"),
    ("contracts", "CONTRACT"),
    ("other", "OTHER"),
]

# Name fragments looked for, case-sensitively, under the ``generated`` folder.
GENERATED_NAME_TYPES = [
    ("invoice_", "INVOICE"),
    ("royalty_", "ROYALTY_STATEMENT"),
    ("contract_", "CONTRACT"),
]

_LANGUAGE_PATTERN = "_(" + "|".join(LANGUAGE_CODES) + ")[_.]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pdf(path) -> Column:
    """Whether the path ends in ``.pdf`` in any letter case."""
    return F.lower(_col(path)).endswith(".pdf")


def document_id(path) -> Column:
    """``DOC_`` plus the upper-case hex MD5 of the path's UTF-8 bytes."""
    return F.concat(F.lit("DOC_"), F.upper(F.md5(_col(path))))


def insight_id(doc_id) -> Column:
    return F.concat(F.lit("INS_"), _col(doc_id))


def top_folder(path) -> Column:
    """Text before the first ``/``; the whole path for a root file."""
    return F.substring_index(_col(path), "/", 1)


def file_name(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def file_format(path) -> Column:
    return F.upper(F.substring_index(_col(path), ".", -1))


def type_from_path(path) -> Column:
    """Provisional document type from the top folder and the file name."""
    p = _col(path)
    top = F.lower(top_folder(p))
    expr = None
    for folder, label in FOLDER_TYPES:
        cond = top == F.lit(folder)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for fragment, label in GENERATED_NAME_TYPES:
        expr = expr.when((top == F.lit("generated")) & p.contains(fragment), F.lit(label))
    expr = expr.when(p.startswith("bridge_"), F.lit("CONTRACT"))
    return expr.otherwise(F.lit("OTHER"))


def language_from_path(path) -> Column:
    """Leftmost known language code between ``_`` and ``_``/``.``; else ``en``."""
    code = F.regexp_extract(_col(path), _LANGUAGE_PATTERN, 1)
    return F.coalesce(F.nullif(code, F.lit("")), F.lit("en"))
