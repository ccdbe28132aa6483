"""Production model monitoring: scoring, evaluation on delayed labels, and drift detection."""
