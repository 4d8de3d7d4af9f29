"""Column expressions shared by the jobs. They use only built-in Spark functions, with no Python UDFs."""
