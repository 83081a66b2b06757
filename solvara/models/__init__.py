"""Training sets, the five classifiers, hyperparameter tuning, and persisted scoring models."""
