"""Operators that turn raw text into language-model training data.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
