"""DataFrame operators shared by the jobs: current-state merges, ranking, iterative graph algorithms."""
