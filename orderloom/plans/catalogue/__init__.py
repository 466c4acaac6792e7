"""Item, bundle and stock reports."""
