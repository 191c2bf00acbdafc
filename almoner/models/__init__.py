"""Model features, distributed training on Spark, and batch scoring."""
