"""DataFrame-to-DataFrame operators: the star schema, engagement metrics,
the A/B test, the churn model, segmentation, data quality and reports."""
