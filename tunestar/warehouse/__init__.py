"""Warehouse storage: typed tables in the session catalog, appends, layouts,
merges and incremental loads."""

__all__ = []
