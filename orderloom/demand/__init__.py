"""Demand aggregation: items sold per weekday, hour and category, computed from wide-format baskets."""
