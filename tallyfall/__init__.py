"""Sales profitability analytics on Spark: from raw tables to a P&L waterfall, reports and forecasts."""

__version__ = "0.1.0"
