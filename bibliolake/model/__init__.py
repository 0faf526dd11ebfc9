"""The six entities of a snapshot and the 31 tables that they are flattened into."""
