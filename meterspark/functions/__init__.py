"""Spark SQL expression builders.

Each takes column names or expressions as strings and returns a SQL expression string, for use in
``selectExpr``, ``where`` and ``functions.expr``. They use only built-in functions, and their results
do not depend on the session time zone or ANSI mode. Strings are used instead of ``Column`` objects
because every ``Column`` call is a round trip to the JVM, which adds up to seconds of overhead.
"""
