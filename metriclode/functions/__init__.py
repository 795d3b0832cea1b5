"""Column expressions built only from native Spark functions, so they run inside the JVM."""
