"""DataFrame-to-DataFrame operators: cleaning, the analysis model, quality
checks, economics reports, cohort curves, delivery audits, approximate
summaries, learned models and table storage."""
