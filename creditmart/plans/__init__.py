"""Jobs that read sources, run the transforms and write the mart's tables."""
