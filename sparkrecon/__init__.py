"""sparkrecon: export-sales reconciliation on Apache Spark.

``sparkrecon.jobs`` holds one function per job taking ``(spark, folder)``;
``sparkrecon.functions``, ``sparkrecon.operators`` and ``sparkrecon.sources``
hold the pieces they are built from.
"""

__version__ = "0.1.0"
