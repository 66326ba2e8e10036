"""Reusable DataFrame operators: keys, versions, point-in-time joins, checks."""
