"""DataFrame transforms for the five pipeline stages, and skew-resistant operators for analytics."""
