"""Source table definitions, shared storage and output formats."""
