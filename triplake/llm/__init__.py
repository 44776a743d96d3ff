"""Preparing text corpora for language-model training: deduplication, quality
filters, decontamination, scoring, mixing and web archives."""
