"""Row-level column expressions that are evaluated in the JVM."""
