"""tallyhall: retail back-office batch jobs on Spark.

Address resolution against a building registry, employee discount roll-ups,
the employee purchase ledger and the table maintenance steps around them,
written as DataFrame transforms that Catalyst plans and Spark distributes.

Layout:

* ``functions``  column expressions (address keys, month labels, lookup JSON)
* ``operators``  DataFrame -> DataFrame transforms, one per processing step
* ``plans``      end-to-end jobs that read tables, run operators and publish
* ``sources``    declared schemas, table readers, the snapshot store, JDBC
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
