"""Listings table management: edits, repairs, search and duplicate detection."""
