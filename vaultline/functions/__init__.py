"""Column expressions used across the library; all run inside the JVM (no Python UDFs)."""
