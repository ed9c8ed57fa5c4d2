"""Ingestion and pre-load queries: files, headers, the ledger and manifests."""
