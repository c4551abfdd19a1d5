"""Column expressions: every function here maps columns to a column and is evaluated in the JVM."""
