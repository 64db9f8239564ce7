"""Multi-step jobs: warehouse load, dashboard refresh and named query jobs."""
