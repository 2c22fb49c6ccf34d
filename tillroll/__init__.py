"""tillroll: retail sales reporting on Spark.

Monthly net spend, headline counts, CSV schema reports and export-folder
catalogs, each written as DataFrame functions over built-in Spark expressions
so the same code runs on a laptop and on a cluster.

Layout:

* ``tillroll.functions``: column expressions (sale dates, money totals, sizes, paths)
* ``tillroll.operators``: DataFrame → DataFrame steps (monthly totals, KPIs, catalogs)
* ``tillroll.sources``: reading tables and CSV exports, JSON output
* ``tillroll.plans``: whole jobs over a data folder, incremental refresh
* ``tillroll.streaming``: the same reports kept current over arriving data
"""

__version__ = "0.1.0"
