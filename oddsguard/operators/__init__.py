"""DataFrame-to-DataFrame transforms that implement the business logic."""
