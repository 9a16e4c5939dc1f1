"""Delivery of results: files, relational tables, key-value hashes, search
indexes, topics and the console. Connection settings always come from the caller."""
