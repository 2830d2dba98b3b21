"""Scalar expression builders that take and return Spark SQL strings.

The feature matrix has hundreds of expressions. Each SQL string needs only one JVM call, whereas
building them from ``Column`` objects would take seconds. Use the results with
``selectExpr``, ``pyspark.sql.functions.expr`` or :func:`creditloom.operators.columns.derive_columns`.
"""
