"""Read the shop's tables and feeds, and write to the warehouse."""
