"""DataFrame-to-DataFrame operators over match results, pages and names."""
