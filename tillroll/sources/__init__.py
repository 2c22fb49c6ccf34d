"""Reading the retail tables and CSV exports, describing schemas, writing JSON records."""
