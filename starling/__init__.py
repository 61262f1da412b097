"""starling: music-streaming and travel-arrivals warehouses built on Spark.

The package turns raw activity logs, a song catalog and travel-arrival
exports into dimensional tables, query-shaped serving tables, quality
reports and analytical answers.  Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so that Catalyst plans the
work and it scales from a laptop to a cluster.

Sub-packages:

* ``sources``   - typed readers for the raw inputs and the code-label file
* ``functions`` - column expressions (time decoding, keys, parsing)
* ``operators`` - keyed de-duplication, load modes, sequences, quality checks
* ``sinks``     - table publishing, partitioned and clustered writes, JDBC
* ``plans``     - the star schema, serving tables, travel warehouse, reports
* ``streaming`` - file streams and windowed reports over log files
"""

__version__ = "0.1.0"
