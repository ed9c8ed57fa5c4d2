"""Audits of the raw feed. A *line* is a distinct combination of the sale fields, compared as exact strings."""
