"""Column expressions that use only built-in Spark functions, so they all run in generated JVM code."""
