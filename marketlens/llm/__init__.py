"""Operators for preparing language-model training data: deduplication, decontamination, extraction, encoding."""
