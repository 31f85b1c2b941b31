"""DataFrame-to-DataFrame steps: cleaning, combining, editing, checks, reconciliation, BOM graphs, sketches."""
