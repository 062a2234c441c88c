"""Column-level building blocks: canonical spellings, money rounding, ratios and display text."""
