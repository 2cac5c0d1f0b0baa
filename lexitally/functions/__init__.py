"""Column expressions. Each is built from Spark SQL functions and runs in the JVM."""
