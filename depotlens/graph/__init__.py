"""A table-backed property graph and the algorithms that run on its edges."""
