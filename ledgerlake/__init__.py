"""ledgerlake: checked loading, integrity checks and reports for expense-claim and summer-camp records.

Everything is expressed as Spark DataFrame or Spark SQL operations so that Catalyst plans the work
and the same code runs on a laptop or a large cluster:

- ``ledgerlake.sources``: declared table specs, typed readers, literal rows and sinks.
- ``ledgerlake.functions``: column expressions (currency conversion, text folding, time of day,
  narrowing to declared widths).
- ``ledgerlake.operators``: reusable relational building blocks (integrity rules, generated keys,
  guarded changes, hierarchy walks, connected components, interval overlaps, approximate stats).
- ``ledgerlake.plans``: the report, check and load jobs, each a function of ``(spark, root)``.
- ``ledgerlake.streaming``: the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
