"""SQL expression builders for cleaning values and computing measures.

Every function takes a Spark SQL expression string (usually a column name) and returns another, so
the same rule works in ``selectExpr``, ``where``, ``F.expr`` and ad hoc SQL. The expressions use
only built-in functions, so evaluation stays in the JVM.
"""
