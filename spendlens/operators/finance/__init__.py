"""Advertising profitability adjusted for cost of goods, fees, working capital, cash flow timing, tax and risk."""
