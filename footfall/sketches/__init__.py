"""Approximations based on small, mergeable sketches, for queries that are expensive to compute exactly."""
