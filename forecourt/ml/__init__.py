"""Feature preprocessing, price models, hyperparameter search and evaluation metrics."""
