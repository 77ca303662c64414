"""Entry points for every job and report, each taking a SparkSession and a directory of exported tables.

These are the quickest way to try a job or inspect an export. Queries that write data use a new scratch lake and
return what they wrote; the exported tables are never modified.
"""
