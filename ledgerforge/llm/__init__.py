"""Preparation of text and vector data for training language models."""
