"""Preparation of language-model training data from the study's text corpus:
quality, language and privacy screening, de-duplication, mixing and packing."""
