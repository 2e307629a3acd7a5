"""gymstar: analytics over a fitness-club constellation warehouse, on Spark.

Three fact tables (visits, class_sessions, payments) share calendar, member and
room dimensions; trainers link to specialisations. Every report is a function
that takes a :class:`~gymstar.sources.warehouse.Warehouse` (plus explicit
parameters) and returns a lazy DataFrame, so Catalyst plans the whole job and
nothing passes through the Spark driver.
"""

from gymstar.functions.filters import Filters
from gymstar.sources.warehouse import Warehouse

__all__ = ["Filters", "Warehouse"]
