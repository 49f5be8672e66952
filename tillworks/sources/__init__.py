"""Readers for the store's tables and writers for results."""
