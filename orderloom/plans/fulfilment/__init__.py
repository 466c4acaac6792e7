"""Warehouse fulfilment reports, from payment to courier handover."""
