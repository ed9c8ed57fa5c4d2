"""Forecasts and models built on the order history. Each is trained only on data available at its cutoff."""
