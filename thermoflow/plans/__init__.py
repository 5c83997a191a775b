"""End-to-end jobs: each reads the landed tables and returns (or writes) its result."""
