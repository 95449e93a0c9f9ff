"""Sketch-based approximations for aggregates that are too expensive to compute exactly."""
