"""Data quality audits for snapshots, CSV exports and the tables built from them."""
