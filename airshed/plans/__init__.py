"""The prepare, train and serve jobs, and named queries over landed tables."""
