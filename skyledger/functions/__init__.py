"""Expression builders for JSON, numbers, times and text. All expressions run inside the JVM.

Most take and return Spark SQL strings, so they compose in ``selectExpr``, ``where`` and ``F.expr``.
"""
