"""Row-level column expressions for timestamps, tags, text and scores, all evaluated in the JVM."""
