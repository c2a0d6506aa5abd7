"""Reading inputs and writing warehouse tables."""

from parcelhouse.sources.tables import Warehouse, read_input

__all__ = ["Warehouse", "read_input"]
