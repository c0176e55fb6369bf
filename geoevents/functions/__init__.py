"""Column expressions. All run in the JVM and none depends on ANSI mode or the session time zone.

Building an expression takes several JVM calls per operator. Columns are immutable and
session-independent, so the most commonly used builders take column names and cache their results.
"""
