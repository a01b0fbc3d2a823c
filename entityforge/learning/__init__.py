"""Spark MLlib model training and inference. Each model is saved and reloaded before use."""
