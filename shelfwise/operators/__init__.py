"""Reusable table operators: cleaning, data-quality checks, ordering, sampling."""
