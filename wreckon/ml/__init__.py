"""Severity models: model input, training, scoring, evaluation and explanation."""
