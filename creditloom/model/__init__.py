"""Training, cross-validation and scoring of gradient-boosted credit default models with Spark ML."""
