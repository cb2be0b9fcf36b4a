"""DataFrame operators: cleaning, history, star schema, quality checks, loads and analytics."""
