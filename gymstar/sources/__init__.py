"""Table sources and sinks: Parquet warehouse folders and CSV text."""

from gymstar.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
