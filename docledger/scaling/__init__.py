"""Joins, running totals and graph traversals that stay parallel under heavy key skew."""
