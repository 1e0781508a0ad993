"""Ready-made jobs over a landing zone of air-traffic reports.

Every function here takes a ``SparkSession`` and the folder that holds the
landing tables (``report_lines``, ``landed_files``, ``feed_manifest`` as
Parquet) and returns a DataFrame.  They are thin compositions of the
operators in ``tidyfeeds.operators`` and the feeds in ``tidyfeeds.plans``.
"""
