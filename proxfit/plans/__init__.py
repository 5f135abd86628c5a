"""Training runs built from passes: the solver and the jobs that combine fits."""
