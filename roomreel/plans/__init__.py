"""The jobs and reports, as functions from DataFrames to DataFrames."""
