"""Revenue and demand forecasting and backtesting."""
