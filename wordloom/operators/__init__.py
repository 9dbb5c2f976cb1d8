"""DataFrame-to-DataFrame building blocks and ML stages."""
