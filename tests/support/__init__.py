"""Test helpers: pure-Python reference implementations, synthetic data and comparison utilities."""
