"""Column expressions. All modules except ``batches`` are evaluated in the JVM."""
