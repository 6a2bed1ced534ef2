"""Operators that turn a raw text corpus into training data.

Each module holds one operator: a function from DataFrames to DataFrames that
runs at cluster scale. ``jobs`` applies them to the standard tables. Nothing
outside this subpackage depends on it.
"""
