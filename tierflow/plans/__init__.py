"""Layer jobs (bronze, silver, gold), the end-to-end refresh, and the report queries."""
