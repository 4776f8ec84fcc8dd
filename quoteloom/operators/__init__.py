"""DataFrame -> DataFrame jobs. Each takes and returns DataFrames and reads nothing itself."""
