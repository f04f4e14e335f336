"""DataFrame-to-DataFrame operators. File paths are handled by the jobs in ``payroute.plans``."""
