"""DataFrame-to-DataFrame analytic operators."""
