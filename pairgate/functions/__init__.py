"""Column expressions for JSON access, join keys, messages and time. All run in the JVM."""
