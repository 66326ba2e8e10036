"""Column expressions shared by the loads. All are built-in Spark functions."""
