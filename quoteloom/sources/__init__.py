"""Readers and writers: typed tables, topic envelopes, bronze, lake and store layouts."""
