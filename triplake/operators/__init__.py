"""DataFrame-to-DataFrame transformations: harmonising, cleaning, reports,
enrichment, profiles, load bookkeeping, scoring and join helpers."""
