"""Whole jobs over a data folder, published reports, and incremental refresh of stored totals."""
