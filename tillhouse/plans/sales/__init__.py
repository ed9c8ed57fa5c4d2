"""Reports on revenue, shipping and products.

Each query reads the feed and applies a transformation over typed order lines. The same transformations accept
a stored silver table converted with :func:`tillhouse.operators.lines.from_silver_form`.
"""
