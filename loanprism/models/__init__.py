"""Loan default models: features, splits, training, scoring and evaluation."""
