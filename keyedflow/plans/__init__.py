"""The jobs: each reads the input tables from a folder and returns its result.

Every public function takes ``(spark, data_dir)`` plus optional parameters, where
``data_dir`` holds the topic tables as ``<table>.parquet``. The DataFrame-level
steps live beside them so the same logic runs on other inputs.
"""

# Width of the time buckets that split a key's ordered records across tasks.
TIME_BUCKET_SECONDS = 60
# Width of the offset (or line position) ranges that do the same for position orders.
POSITION_BUCKET = 65536
