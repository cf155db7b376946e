"""DataFrame -> DataFrame operators: alias resolution, normalization, enrichment, ordering, checks."""
