"""Reconciliation of the seller's items with the marketplace inventory."""
