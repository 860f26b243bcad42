"""Column expressions: scoring, time conversion, routing and message codecs."""
