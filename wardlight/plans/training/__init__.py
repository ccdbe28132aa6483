"""Labels, training datasets, retraining and promotion."""
