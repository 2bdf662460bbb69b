"""Composed plans: the order risk report and the outputs built on it."""
