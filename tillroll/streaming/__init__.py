"""Monthly totals, headline counts and the file catalog kept current over arriving files."""
