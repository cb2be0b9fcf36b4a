"""Jobs: each reads a folder of source tables and composes operators into one result."""
