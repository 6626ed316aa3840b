"""Scalar transformations that take and return Spark SQL expression strings.

Use the results with `selectExpr`, `where` or `F.expr`. They are strings rather than `Column`
objects because loan tables are wide: a projection over a hundred features takes seconds to build
through the Column API and milliseconds as SQL, for the same plan.
"""
