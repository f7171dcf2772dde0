"""Writers for tables partitioned by week and day, catalog tables, exports and archives."""
