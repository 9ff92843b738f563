"""Column expressions. All are native, and none depends on the session's time zone or ANSI mode.

Every step in building an expression is a call into the JVM. Columns are immutable and belong to no session,
so throughout the package the large ones are built once and cached; a stream would rebuild them per batch.
"""
