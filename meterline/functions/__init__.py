"""Column expressions shared by the batch jobs, the features and the quote service."""
