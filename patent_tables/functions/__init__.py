"""Column expressions for the text rules of patent pages and stored rows."""
