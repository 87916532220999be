"""DataFrame transformations for each pipeline stage, from raw file bytes to gold tables."""
