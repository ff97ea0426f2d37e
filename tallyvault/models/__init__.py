"""Machine learning jobs: feature engineering with DataFrames and model training with Spark ML."""
