"""Readers and stores: input tables, CSV deliveries, the run tracker, the model registry and shared storage."""
