"""Dry runs that apply each layer's own transformations to the feed without writing any output."""
