"""Data sources: stored tables, input text files and streams."""
