"""Corpus operators for preparing language-model training data.

Each module holds one operator with its general interface and a thin query
``(spark, location)`` that applies it to a whole table.
"""
