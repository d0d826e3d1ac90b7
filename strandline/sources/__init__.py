"""Reading and writing the workflow's tables."""
