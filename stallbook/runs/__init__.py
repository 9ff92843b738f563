"""The sync run log and the marketplace responses for each run."""
