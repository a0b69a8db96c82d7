"""Column expressions composed of Spark built-in functions, for batch and streaming DataFrames."""
