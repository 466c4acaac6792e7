"""Models that train on historical orders and score orders placed after a cutoff."""
