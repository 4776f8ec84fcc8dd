"""Training-data operators: dedup, decontamination, mixing, formatting, scans, scoring and sharding of text tables."""
