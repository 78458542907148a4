"""End-to-end batch jobs: each takes DataFrames and writes its tables to an output folder."""
