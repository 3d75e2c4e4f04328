"""silt: data-lake jobs on Spark's DataFrame, SQL and Structured Streaming APIs.

Subpackages:

* ``sources`` -- reading and writing files, catalog tables, JDBC tables and documents.
* ``functions`` -- column expressions: exact epoch conversions, normalisation, fingerprints,
  declared schemas.
* ``operators`` -- reusable DataFrame operators: lookups, deduplication, merges, table
  history, physical layout.
* ``plans`` -- the lake's reports and jobs, each a function of (spark, lake folder).
* ``streaming`` -- file and message streams, windowed counts, the bronze/silver/gold pipeline.
"""
