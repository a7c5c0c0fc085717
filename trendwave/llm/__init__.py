"""Operators for preparing language-model training data: deduplication, quality
rules, personal-data detection, source mixing, scoring, search, token counting,
packing and chat formatting.

Each module holds one operator with its general interface, and a function of
``(spark, table_dir)`` that applies it to a whole stored table.
"""
