"""Reusable DataFrame operators: filters, ordering, de-duplication."""
