"""Readers: raw shop tables, CSV datasets, object-store CSV and file manifests."""
