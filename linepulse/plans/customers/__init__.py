"""Reports on the subscriber base: tenure, traffic, revenue, experience and churn."""
