"""DataFrame -> DataFrame operators: staging, facts, marts, quality checks and data assertions."""
