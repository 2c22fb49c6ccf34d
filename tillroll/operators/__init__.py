"""DataFrame → DataFrame steps: monthly sales, headline counts, folder catalogs, per-row columns."""
