"""DataFrame-to-DataFrame transformations: typing, facts, rollups, metrics and reports."""
