"""Small pre-aggregated tables that serve queries without rescanning the history."""
