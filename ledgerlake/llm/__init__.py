"""Preparation of training text: scanning, deduplication, scoring, mixing and sharding."""
