"""End-to-end jobs over a folder of tables, one function per job.

Every job takes ``(spark, folder)`` plus keyword settings, reads the tables it
needs from ``folder`` and returns a DataFrame. Jobs that write files take an
output path, or write to a fresh folder under the session's checkpoint folder.
"""
