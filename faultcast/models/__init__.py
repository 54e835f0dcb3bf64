"""Fitted models: failure classifiers, lifetime distributions, clusters and forecasts."""
