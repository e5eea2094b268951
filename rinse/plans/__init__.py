"""Multi-step jobs: automatic cleaning, recipes, dataset processing and table-level jobs."""
