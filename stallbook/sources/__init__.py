"""Table definitions, schema-validating readers, the four order feeds, and the output store."""
