"""Operators for preparing text corpora: quality rules, classifiers, near-duplicate
joins, decontamination, span removal, token counts, source mixing and sharding.

Each module holds one operator, documented with what it does for nulls, empty texts,
repeated rows and very large groups, and the report that applies it to a whole
``documents`` table. Nothing else in the library imports this subpackage.
"""
