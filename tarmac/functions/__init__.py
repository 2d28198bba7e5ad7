"""Column expressions: times, lenient numbers, flags, sky text and hashes."""
