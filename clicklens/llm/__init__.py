"""Operators that turn raw text into training data for language models.

Each module holds one operator: a general interface over DataFrames, and a
function of (spark, folder) that applies it to a whole table.
"""
