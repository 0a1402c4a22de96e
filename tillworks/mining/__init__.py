"""Market basket analysis: finding items that are frequently bought together."""
