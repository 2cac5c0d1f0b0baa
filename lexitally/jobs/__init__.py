"""Jobs that write output files. All paths are supplied by the caller and never overwritten."""
