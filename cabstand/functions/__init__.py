"""Column expressions shared by the operators. All use built-in Spark functions rather than UDFs.

Building a large expression takes thousands of calls into the JVM. Columns are immutable, so the functions that build
large expressions are cached, both here and in the operators.
"""
