"""Relational building blocks of the jobs; every function maps DataFrames to DataFrames."""
