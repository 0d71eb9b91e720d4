"""Order analytics on Spark: a store, a versioned warehouse, and demand forecasts."""
