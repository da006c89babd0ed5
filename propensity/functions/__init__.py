"""Column expressions. These are evaluated entirely in the JVM and never trigger a Spark job."""
