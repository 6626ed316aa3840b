"""Structured Streaming jobs.

Each call processes the files added to an input table since the last call with the same `out_dir`
and returns the cumulative result. No watermark is set, because arbitrarily late rows and duplicates
must be handled correctly. State is stored in RocksDB, so it can exceed executor memory.
"""
