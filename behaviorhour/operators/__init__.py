"""DataFrame-to-DataFrame operators: preparation, rollups and reports."""
