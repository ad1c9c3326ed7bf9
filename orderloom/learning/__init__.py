"""Models trained on the sales tables. No prediction uses its own label, avoiding target leakage."""
