"""Built-in queries over a folder of retail extracts. Each takes ``(spark, folder)``.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``. To keep the
output, call the underlying job with your own warehouse.
"""
