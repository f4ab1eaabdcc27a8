"""Column-to-column functions used by the table operators."""
