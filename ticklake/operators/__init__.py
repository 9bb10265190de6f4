"""DataFrame-to-DataFrame operators: typing, constraints, merges, checks, masks, metrics."""
