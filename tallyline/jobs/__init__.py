"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads its tables from ``<folder>/<table>.parquet`` and returns a lazy DataFrame (jobs
that must write, such as the export loader and the streaming counts, write under the session's
shared checkpoint folder first).  ``python -m tallyline.jobs NAME FOLDER [OUTPUT]`` runs one job
and, given OUTPUT, stores its result there as Parquet.
"""
