"""Document quality classification using heuristics with boosted trees, and nearest neighbours."""
