"""salesmart: a Spark-native daily sales mart.

Raw sales extracts (transactions, customers, products, exchange rates and a
country-to-region map) are cleaned into staging tables, joined into a
transaction fact table and a daily aggregate, and summarised into quality
profiles, business reports and distribution tables.

Everything is expressed with DataFrame operators and built-in Spark SQL
functions, so the same code runs on a laptop session or a large cluster.

Subpackages:

- ``functions``: column expressions (null tokens, amount/time parsing, status map).
- ``sources``: readers and writers for the raw, staging and output zones.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, joins,
  quantiles, profiles, reports, distributions, analytics).
- ``plans``: composite jobs (staging run, mart build, daily refresh, reports)
  and the catalogue of named queries over a raw-data folder.
- ``streaming``: Structured Streaming versions of the ingest and aggregates.
"""

__version__ = "0.1.0"
