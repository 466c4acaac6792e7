"""Customer identity and value reports."""
