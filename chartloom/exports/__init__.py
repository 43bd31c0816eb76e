"""Audit incoming deliveries and export resources for downstream consumers."""
