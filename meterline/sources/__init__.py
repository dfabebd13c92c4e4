"""Readers for bronze files and stored layers; writers for silver and gold."""
