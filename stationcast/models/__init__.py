"""Trainable models: feature models, linear models and wide-and-deep networks."""
