"""Customer churn: detection, trends and outreach."""
