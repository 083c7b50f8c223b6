"""Column expressions: lenient number parsing, text normalisation, calendar and buckets."""
