"""End-to-end jobs.

Each module holds DataFrame-to-DataFrame jobs for one domain and ``run_*``
entry points that read the named input tables from a data folder, so the same
job runs from tests, the command line or a scheduler.
"""
