"""Machine learning models trained on historical shop data, each with a holdout evaluation metric."""
