"""Sales ledger cleaning, rolling windows and churn labels."""
