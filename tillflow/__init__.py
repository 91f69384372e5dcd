"""tillflow: point-of-sale analytics on Spark.

Turns raw till tables (transaction headers and their child tables, an item
attribute master, menu documents and a load log) into sales, tax and
complimentary-sale fact tables and their period rollups, and moves data in
and out of keyed tables, document collections and export files.

Every operator is a ``DataFrame -> DataFrame`` function; I/O happens only in
``tillflow.sources`` (reads), ``tillflow.operators.store`` (keyed Parquet
tables) and ``tillflow.operators.export`` (files).
"""

__version__ = "0.1.0"
