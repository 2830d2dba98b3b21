"""Generic DataFrame transformations with no credit-specific logic.

Every operator assumes skewed data, where one key may hold a third of all rows; see :mod:`creditloom.operators.skew`.
"""
