"""Column expressions for the feeds' value formats: timestamps, amounts, JSON and base64."""
