"""Data sources: raw tables, CSV files in a landing folder, and CSV files archived as table rows."""
