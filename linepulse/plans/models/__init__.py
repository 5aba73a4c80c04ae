"""Statistical models of churn, complaints, usage and network behaviour."""
