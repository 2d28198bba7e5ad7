"""DataFrame-to-DataFrame building blocks: lookups, windows, profiles, sampling."""
