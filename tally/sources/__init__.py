"""Readers: Parquet tables by name, text folders, positional CSV and the lexicon."""
