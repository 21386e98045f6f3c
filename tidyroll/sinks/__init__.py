"""Writers for CSV outputs and incrementally updated batch tables."""
