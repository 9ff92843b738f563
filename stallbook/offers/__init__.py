"""Keep the offers table up to date from the marketplace's JSON responses."""
