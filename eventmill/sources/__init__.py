"""Readers for landing tables, buckets, CSV and ZIP uploads, and large JSON arrays."""
