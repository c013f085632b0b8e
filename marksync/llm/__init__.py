"""Operators that prepare text corpora for training language models: quality rules, language
identification, main-text extraction, deduplication, mixing, packing, scoring, vector search
and web archives. Each module holds one operator and the query that applies it to a table."""
