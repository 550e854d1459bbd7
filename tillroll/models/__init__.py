"""Machine learning models, each with evaluation metrics computed on held-out data."""
