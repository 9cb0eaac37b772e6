"""Data sources and storage: CSV files, input tables, the catalog and the warehouse."""
