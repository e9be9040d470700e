"""Column expressions. Each takes and returns a ``Column`` and runs inside the JVM."""
