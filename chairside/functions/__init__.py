"""Scalar expressions and ranking helpers used across the operators."""
