"""Readers and writers of the transaction tables."""
