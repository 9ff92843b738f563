"""Sales and inventory reports."""
