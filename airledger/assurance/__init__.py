"""Revenue assurance: leakage detection and what-if pricing analysis."""
