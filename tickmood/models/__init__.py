"""Models that are trained on the stored tables, and the jobs that apply them."""
