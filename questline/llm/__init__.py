"""Preparation of text corpora for language-model training: counts, de-duplication, filters and tokenised output."""
