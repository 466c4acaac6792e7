"""Shipping label layouts and their shared blocks."""
