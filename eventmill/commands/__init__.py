"""Job entry points that take paths and options. Each is exposed as a CLI command."""
