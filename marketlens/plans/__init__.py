"""Workload jobs. Each module composes operators into the jobs of one workload and
offers ``run_*`` entry points that read the input tables of a data folder."""
