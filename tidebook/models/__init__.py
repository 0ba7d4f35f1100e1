"""The business logic, as functions from DataFrames to a DataFrame. None of them reads, writes or runs anything."""
