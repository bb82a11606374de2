"""Column expressions and helpers for column lists. Nothing here triggers a Spark job."""
