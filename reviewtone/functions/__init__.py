"""Row-level column expressions that run in the JVM, in both batch and streaming queries."""
