"""Column expressions shared by the jobs: line tokens, log times, URLs, addresses, JSON."""
