"""Column expressions: field typing, stamps, month keys, ages, validity rules and measures."""
