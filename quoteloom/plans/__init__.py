"""Named end-to-end jobs. Each takes ``(spark, base)`` where ``base`` is a folder of input tables."""
