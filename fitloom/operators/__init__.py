"""Algorithms shared across jobs: skew handling, ordered sums, action values and least squares."""
