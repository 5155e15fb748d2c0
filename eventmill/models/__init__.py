"""Models trained on the event table with Spark ML."""
