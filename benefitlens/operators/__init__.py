"""DataFrame operators: plan intervals, claim time series, roster
reconciliation, row quality, enrichment, increments and identity graphs."""
