"""Jobs that build and maintain the warehouse tables."""

from tillhouse.warehouse.layers import Warehouse

__all__ = ["Warehouse"]
