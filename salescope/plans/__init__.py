"""Runnable jobs: each ``job(spark, data_dir)`` reads an export folder and
returns the job's result as a DataFrame.

``data_dir`` is a folder holding ``deal_rows.parquet``, ``crm_calls.parquet``
and ``geo_deals.parquet``. Jobs that keep tables write them under the shared
working folder (see ``salescope.sources.tables.output_root``) and return the
table read back.
"""
