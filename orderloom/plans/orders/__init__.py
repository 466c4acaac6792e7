"""Order state reports."""
