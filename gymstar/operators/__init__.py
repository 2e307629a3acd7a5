"""Reports over the warehouse: each takes a Warehouse and parameters and returns a DataFrame."""
