"""Column expressions shared by the operators.  All are built-in Spark
expressions (higher-order functions included), so they run in the JVM."""
