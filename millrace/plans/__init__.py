"""The named jobs.  Each is a function of ``(spark, tables_dir)`` that reads the
plant's stored tables from ``tables_dir`` and returns its result as a DataFrame.

Jobs that must write (streams, exports, versioned tables, published topics) write
under a fresh folder inside the session's shared checkpoint directory and return
what they wrote, read back.
"""
