"""Column expressions. All of them are built from Spark functions and run inside the JVM."""
