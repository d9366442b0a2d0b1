"""Frame-to-frame operators of a cohort job: filters, ranking and selection,
comparison, labelling, enrichment and cohort overlap."""
