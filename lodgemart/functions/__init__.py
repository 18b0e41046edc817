"""Column expressions: money, calendar, keys and strict text parsing. All run inside the JVM."""
