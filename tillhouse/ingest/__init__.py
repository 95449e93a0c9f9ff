"""Jobs that populate and maintain the raw layer: loads, merges and compaction."""
