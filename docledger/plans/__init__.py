"""Definitions of the twelve pipeline tables and the job that keeps them up to date."""
