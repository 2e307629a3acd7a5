"""Jobs composed of reports: standard runs, loads, exports and refreshes."""
