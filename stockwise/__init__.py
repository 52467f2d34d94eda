"""stockwise: inventory analytics for an auto-parts shop, written as Spark DataFrame jobs.

The package loads raw parts and sales exports into a validated star schema, ranks parts
into ABC (Pareto) classes by revenue, measures daily demand with no-sale days counted as
zero, and computes each part's safety stock and reorder point, together with the report
tables a buyer reads.

Layout:

- ``functions``: column expressions (text parsing, exact rounding, classes, formatting).
- ``sources``: readers and writers (legacy exports, CSV, JDBC).
- ``operators``: ``DataFrame -> DataFrame`` transforms that chain with ``df.transform``.
- ``plans``: jobs that read a source folder, run operators and write tables.
- ``streaming``: Structured Streaming versions of the load and its running aggregates.
"""

from stockwise.config import PolicyParams

__all__ = ["PolicyParams"]
