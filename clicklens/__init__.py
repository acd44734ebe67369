"""clicklens: search click-log analytics on Apache Spark.

The package collects raw search click logs, parses them, and reports in batch
and in real time the most viewed topics, the number of distinct topics and the
busiest minutes of the day. Around that core it offers versioned wide-column
cell tables, partitioned message logs with consumer offsets, text
aggregation, sessionisation, sketches and a few learned models, all written
with DataFrames, Spark SQL and Structured Streaming.

Layout:

* ``functions`` - Column expressions (time parsing, hosts, digests, tokens).
* ``sources``   - readers and writers for tables, text, JSON and archives.
* ``operators`` - DataFrame-to-DataFrame operators, grouped by subject.
* ``streaming`` - streaming sources, sinks and live jobs.
* ``plans``     - named jobs over a folder of tables, one per report.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
