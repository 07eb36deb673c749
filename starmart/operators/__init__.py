"""Warehouse operators: batches, surrogate keys, upserts with change capture, facts."""
