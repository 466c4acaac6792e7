"""Read a tenant's tables and write results."""
