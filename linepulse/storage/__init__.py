"""Storage layer: the warehouse, its tables and the shared scratch folder for intermediate data."""
