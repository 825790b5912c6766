"""folio: document analytics on Spark.

Turns a folder of business documents (invoices, royalty statements,
licensing agreements, notes) and the answers a classification/extraction
service gave about them into queryable tables: a file catalog, parsed text,
translations, typed enrichment fields, one insight row per document with a
review decision, and reports and health metrics on top.

Every job is a DataFrame -> DataFrame function; nothing is collected to the
driver except fixed-size vocabularies used to build expressions.
"""

__all__ = ["session"]
