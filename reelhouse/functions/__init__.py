"""Column expressions: each takes and returns a ``Column`` and runs in the JVM."""
