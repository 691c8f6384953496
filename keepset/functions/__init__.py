"""SQL expression builders and small NumPy helpers that run on executors.

The builders take and return Spark SQL strings. Strings can be nested inside SQL lambdas, and a sum
over 150 features reaches the JVM in one call instead of one call per operator.
"""
