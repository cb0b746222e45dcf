"""Preparing text corpora for language-model training as Spark jobs.

Each module holds one operation over a table of documents or vectors:
``packing``, ``token_counts``, ``mixing``, ``substring_dedup``, ``quality``,
``pii``, ``vector_search``, ``near_dedup``, ``sharding`` and ``toxicity``.
``jobs`` applies each of them to a folder of parquet tables.
"""
