"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries state, in plain SQL over the same tables, what each job
returns; the tests run them in DuckDB and compare.
"""

# The sale date rule: a real yyyy-mm-dd date at the start of the space-trimmed text,
# alone or followed by a space or 'T'.
SALE_DATE = (
    "CASE WHEN regexp_matches(trim(date_id), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\\z)') AND trim(date_id) NOT LIKE '0000%' "
    "THEN TRY_CAST(substr(trim(date_id), 1, 10) AS DATE) END"
)

# Net spend per (month, year) of the sale date, summed exactly, rounded half away from zero.
MONTHLY_TOTALS = f"""
SELECT CAST(month(sale_date) AS INTEGER) AS month,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(round(sum(CAST(net_spend_amt AS DECIMAL(38, 8))), 2) AS DOUBLE) AS net_spend_amt
FROM (SELECT {SALE_DATE} AS sale_date, net_spend_amt FROM transactions)
GROUP BY 1, 2
"""

# Readable size of size_bytes: one decimal, powers of 1024, NULL from 1024^5 up.
SIZE_TEXT = """CASE
  WHEN size_bytes IS NULL OR size_bytes >= 1125899906842624 THEN NULL
  WHEN size_bytes < 1024 THEN printf('%.1f bytes', CAST(size_bytes AS DOUBLE))
  WHEN size_bytes < 1048576 THEN printf('%.1f KB', size_bytes / 1024.0)
  WHEN size_bytes < 1073741824 THEN printf('%.1f MB', size_bytes / 1048576.0)
  WHEN size_bytes < 1099511627776 THEN printf('%.1f GB', size_bytes / 1073741824.0)
  ELSE printf('%.1f TB', size_bytes / 1099511627776.0) END"""

# Parent folder and name of entry_path, split at the last '/' or '\'.
PARENT_PATH = ("CASE WHEN regexp_matches(entry_path, '[/\\\\]') "
               "THEN regexp_extract(entry_path, '^(.*)[/\\\\][^/\\\\]*$', 1) END")
ENTRY_NAME = "regexp_extract(entry_path, '[^/\\\\]*$')"
