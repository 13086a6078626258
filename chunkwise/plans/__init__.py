"""Jobs: read the service's tables from a folder, run the operators, write results.

Every job takes ``(spark, root)`` first, where ``root`` holds one
``<table>.parquet`` per table, and returns its result as a DataFrame. Jobs that
write tables put them under ``out`` (a new folder below the session's
checkpoint directory when not given).
"""
