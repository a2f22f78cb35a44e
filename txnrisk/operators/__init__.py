"""DataFrame-to-DataFrame operators over the canonical transactions and their aggregates."""
