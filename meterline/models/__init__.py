"""Fare models with Spark MLlib."""
