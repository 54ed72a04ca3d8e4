"""Preparing text corpora for language-model training: duplicates, language, licences, packing."""
