"""Column expressions for parsing dirty strings and building UTC date parts, hash keys and RDF terms."""
