"""Period extracts: consistent subsets of the lake, built by following foreign keys across tables."""
