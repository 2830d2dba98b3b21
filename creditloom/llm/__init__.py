"""Text preprocessing for language-model training: extract, filter, deduplicate, score, mix, pack and shard.

Document operators take a DataFrame with ``doc_id`` and ``text``. Rows with identical values in both
columns are treated as one document and get one result. When an operator returns its input columns,
a result column overwrites any input column of the same name. Nothing else in the library depends on
this package.
"""
