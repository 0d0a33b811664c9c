"""scrubjay: profile and clean tables at scale with PySpark.

Given any DataFrame, scrubjay finds duplicate rows, missing and nearly empty
columns, stray whitespace, inconsistent casing, numbers stored as text and
outliers; recommends an ordered cleaning recipe; applies the steps a reviewer
approves; validates the result and reports before against after.  Every
statistic is a Spark aggregate, so the same code serves one small table or
millions of uploaded datasets processed together, keyed by ``dataset_id``.
"""

__version__ = "0.1.0"
