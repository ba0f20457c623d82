"""Aspect-based review sentiment analytics on Spark.

The library turns raw business and review records into sentiment tables:
a cohort of businesses, a cleaned review corpus, per-aspect (food, price,
service) ratings from trained classifiers, lexicon sentiment scores, a
per-business scorecard, a per-review detail table and competitor reports.

Every job is a DataFrame-in, DataFrame-out function; the caller triggers the
action. Sub-packages:

- ``sources``: declared schemas, table readers and file sinks.
- ``functions``: column expressions (text cleaning, tokens, number parsing).
- ``operators``: relational building blocks (cohort, scorecard, joins, models).
- ``plans``: end-to-end jobs reading a folder of tables.
- ``streaming``: incremental ingest and continuously maintained tables.
"""

__version__ = "0.1.0"
