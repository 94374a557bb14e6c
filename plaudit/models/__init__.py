"""Classifiers, cross-validated hyperparameter search and model persistence."""
