"""Operators that prepare text corpora for language-model training.

Sharding, near-duplicate search, benchmark decontamination, line de-duplication, tokenization,
vector search, language identification, secret scans, chat formatting and toxicity scores.
``ledgerlake.llm.jobs`` applies each of them to the stored tables.
"""
