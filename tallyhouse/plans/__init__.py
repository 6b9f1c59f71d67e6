"""Jobs and reports.

Each is a function ``(spark, source, store=None, ...)`` that returns a DataFrame. ``source`` is the
directory of input tables and ``store`` is the directory of published results; see ``Warehouse``.
"""
