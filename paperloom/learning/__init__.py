"""Model training, persistence and inference with Spark."""
