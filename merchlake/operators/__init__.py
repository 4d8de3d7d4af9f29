"""Domain-independent DataFrame operators: skew handling, per-key row selection, graph algorithms and pair counts."""
