"""Brute-force reference implementation in plain Python: row by row, sharing no code with the library.

Each function in ``intake``, ``joins``, ``jobs`` and ``downstream`` yields the expected rows for the
query plan it is named after.
"""
