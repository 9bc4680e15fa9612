"""DataFrame-to-DataFrame operators: resampling, filling, de-duplication, checks."""
