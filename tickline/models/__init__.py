"""Models trained on the tables and sequences."""
