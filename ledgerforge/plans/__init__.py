"""Warehouse loads and analytic jobs, each a function from feeds to a DataFrame."""
