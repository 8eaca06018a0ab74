"""Column expressions shared by the plans. Everything here is a built-in Spark expression."""
