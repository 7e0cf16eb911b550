"""Transformations and storage for the five star schema tables."""
