"""Column expressions. All use built-in Spark functions, except for the decompression UDF."""
