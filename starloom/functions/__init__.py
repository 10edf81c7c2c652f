"""Column expressions for dates, money, text and JSON, all evaluated inside the JVM."""
