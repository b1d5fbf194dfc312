"""The data products, as functions from DataFrames to DataFrames.

* ``warehouse``: dimensions and facts of the star schema;
* ``refresh``: the full warehouse refresh and the warehouse DDL;
* ``reports``: the three reporting views;
* ``lakehouse``: bronze, silver and gold layers and their refresh;
* ``checks``: data-quality checks and reconciliations;
* ``analysis``: analyses for purchases, VAT, bank payments, filings and staff;
* ``*_sql`` and ``reference_sql``: DuckDB statements of each exact result,
  used by the tests.
"""
