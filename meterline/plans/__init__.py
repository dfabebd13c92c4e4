"""Query functions over a folder of stored tables, and storage-to-storage jobs."""
