"""rxaudit: pharmacy inventory audits as Spark jobs.

Cleans messy pharmacy and distributor exports, maps vendor columns onto common
tables, validates them and reconciles what was dispensed against what was bought,
for every audit run at once. Also loads wholesaler sales and rebate workbooks and
answers list-style queries with tenant scoping.

Modules:

- ``functions``: column expressions (drug codes, dates, quantities, digits).
- ``operators``: DataFrame-to-DataFrame steps (filters, reconciliation, BIN
  reports, grid cleaning, column mapping, validation, sales, relations, table
  maintenance, list queries).
- ``sources``: decoders for delimited files, workbooks and archives, the run
  partitioned store and the report writers.
- ``plans``: end-to-end jobs (audit, loads) and one function per named query.
- ``streaming``: file-arrival jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
