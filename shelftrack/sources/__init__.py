"""Sources: archived search responses, snapshot CSV records and category manifests."""
