"""Preparing text corpora for training language models: archives, secrets,
personal data, duplicates, contamination, quality, mixing and token files."""
