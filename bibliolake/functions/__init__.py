"""Scalar functions composed from Spark built-ins.

Each takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
``expr``. Strings nest freely inside lambda expressions, and building a plan over roughly two
hundred columns takes a handful of JVM calls rather than thousands.
"""
