"""Column expressions. All use only built-in Spark functions and also work on streaming DataFrames."""
