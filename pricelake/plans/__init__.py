"""Composite jobs: warehouse tables, loads between layers and the runnable job entry points."""
