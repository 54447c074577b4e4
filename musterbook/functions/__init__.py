"""Scalar functions composed from Spark built-ins.

Each takes Spark SQL expression strings, usually column names, and returns another. They can be
nested and used in ``selectExpr``, ``where``, ``pyspark.sql.functions.expr`` and ``spark.sql``::

    ledger.selectExpr(f"{parse_day('dtini')} AS absence_date")

The whole expression is sent to the JVM in one call, which keeps plan construction fast.
"""
