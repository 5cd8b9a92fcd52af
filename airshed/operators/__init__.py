"""DataFrame-to-DataFrame steps: means, rankings, weekly changes, anomalies,
feed-quality checks, sketches and the weekly forecast."""
