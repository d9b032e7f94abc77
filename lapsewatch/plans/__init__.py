"""Composed report runs: the lapse report, its what-if variants and its export."""
