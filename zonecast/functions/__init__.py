"""Column expressions. Everything here runs inside the JVM and triggers no Spark jobs.

Long formulas are written as SQL strings: every ``Column`` operation makes about a dozen Py4J calls,
which for hundreds of terms takes longer than planning the query.
"""
