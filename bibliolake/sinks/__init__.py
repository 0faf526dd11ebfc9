"""Writers for CSV directories, catalog tables, relational databases and updatable tables."""
