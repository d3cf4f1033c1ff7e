"""Model evaluation, iterative fits and learned models beyond the standard forecast."""
