"""Models fitted to the request log using Spark aggregations."""
