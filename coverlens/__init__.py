"""Coverage and compliance reporting for school administration exports, on Spark.

The library reads the raw exports of a school administration system (schools in a
five-level place tree, classes, staff, postings, accounts, submitted assessment marks)
and the headcount and contact workbooks, and builds the registration, submission,
completion and dispatch reports that district inspectors work from.

Every report is a plain function ``report(spark, base, **params) -> DataFrame`` over
the tables stored under ``base``; nothing is computed until a sink or an action runs.
"""

__version__ = "0.1.0"
