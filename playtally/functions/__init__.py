"""Column expressions for numbers, names and dates. All run in the JVM, without Python UDFs."""
