"""Simple listing queries, each a single filter, join, aggregation or conversion, to run directly or build on."""
