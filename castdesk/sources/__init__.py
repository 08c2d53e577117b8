"""Reading and writing the newsroom tables."""
