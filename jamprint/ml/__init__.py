"""Clustering, cluster diagnostics, neighbour search and prediction for profiles and readings."""
