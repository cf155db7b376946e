"""Operators for preparing text and vector collections as training data.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` wires them to a folder of Parquet tables.
"""
