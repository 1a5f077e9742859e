"""Operators that turn raw text into training data.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables of a folder.
"""
