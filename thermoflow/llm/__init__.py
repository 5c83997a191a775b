"""Preparing text corpora for model training: filters, near-duplicate search, tokenizing and packing.

Every module holds one operator with its own interface, and below it the query
that applies the operator to a whole table.
"""
