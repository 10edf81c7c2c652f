"""Market basket analysis. A basket is the set of products in one order."""
