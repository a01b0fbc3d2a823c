"""Column expressions that use only Spark SQL built-ins, so all processing stays in the JVM."""
