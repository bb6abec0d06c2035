"""Classifiers that predict an industry code from document features."""
