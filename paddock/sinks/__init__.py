"""Where and how tables are written: layer databases and whole, partitioned and incremental writers."""
