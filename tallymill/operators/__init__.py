"""Generic DataFrame transformations, parameterized by columns and limits.

Column names that start with an underscore are reserved for the operators' internal columns.
"""
