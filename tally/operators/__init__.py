"""DataFrame -> DataFrame jobs.  Each module groups one area of work."""
