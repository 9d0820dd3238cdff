"""Preparing text corpora for language-model training.

Operators for cleaning, deduplicating, scoring, mixing and packing documents.
Each takes DataFrames and reads only the columns it names (``doc_id`` and
``text``, mostly), so extra columns with any name do no harm.
"""
