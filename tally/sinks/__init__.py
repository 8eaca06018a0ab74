"""Writers for text outputs and result tables."""
