"""Table operators: window averages, lateness, change flags, series queries and metric rollups."""
