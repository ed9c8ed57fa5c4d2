"""Customer reports. IDs are compared by exact string match."""
