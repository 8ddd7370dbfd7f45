"""End-to-end jobs: named queries, imports and table rewrites."""
