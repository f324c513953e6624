"""DataFrame-to-DataFrame building blocks of the triangle jobs."""
