"""DataFrame-to-DataFrame transformations. Table writes are left to the jobs."""
