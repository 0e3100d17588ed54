"""Synthetic data generation from a declarative spec or a profile of recorded events."""
