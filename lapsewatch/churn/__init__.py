"""Three churn models: a stacked classifier, BG/NBD and Cox proportional hazards."""
