"""Scans and sinks: landed tables, CSV snapshot files and the warehouse folders."""
