"""Product and revenue reports over the event and profile tables."""
