"""Preparing text collections for language-model training: rules, near-duplicates,
decontamination, secrets, tokens, packing, archives, chat formatting and page text."""
