"""quoteloom: futures market-data processing on Spark DataFrames.

Raw broker messages become canonical tick rows, legacy depth operations become
order books, stored ticks are deduplicated and served as bars and latest-value
views, macro reports are loaded into a star-schema warehouse, and data-quality
and cross-contract analytics run as ordinary Spark jobs.

Sub-packages:
  sources    typed table readers, topic envelopes, bronze/lake/store writers
  functions  column expressions (contract codes, event references, parsing)
  operators  DataFrame -> DataFrame jobs (ticks, book, bars, quality, ...)
  plans      named end-to-end jobs that read a table directory
  streaming  Structured Streaming forms of the stateful jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
