"""Column expressions. They run no job and work on tables and streams alike."""
