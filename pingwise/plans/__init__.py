"""Multi-step jobs: enrichment, the catalogue job and the periodic summary refresh."""
