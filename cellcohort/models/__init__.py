"""Models fitted with distributed aggregations, keeping the training rows on the executors."""
