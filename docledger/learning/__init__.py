"""Models trained on documents and their manually assigned labels."""
