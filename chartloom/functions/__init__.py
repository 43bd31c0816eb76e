"""Column expression helpers shared across jobs.

Each helper takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` and
`expr`. They use only built-in functions, so all evaluation stays in the JVM.
"""
