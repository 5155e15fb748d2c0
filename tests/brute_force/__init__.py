"""Row-by-row reference implementations of the plans, in plain Python without library code.

Each function named after a plan takes the input data directory and produces the expected rows.
"""
