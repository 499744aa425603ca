"""Dashboard metrics from sketches and histograms, and audit sampling."""
