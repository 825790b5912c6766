"""Readers for the input tables and the document folder."""
