"""Demand forecasting with a random forest: training, publishing predictions and evaluation."""
