"""Runnable jobs: each reads the source tables of a data folder and returns its result.

Every job has the signature ``job(spark, data_dir, **parameters)``.  Jobs
that keep tables write them to a fresh :class:`tillflow.warehouse.Warehouse`
unless one is passed in, and return what they stored, read back.
"""
