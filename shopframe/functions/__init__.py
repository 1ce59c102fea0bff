"""Column expressions shared by the shop jobs (all built-in Spark functions)."""
