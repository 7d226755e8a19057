"""Composite plans: manifests from the catalog, manifests from the sources, and the sync."""
