"""Revenue by day, month, channel and customer group."""
