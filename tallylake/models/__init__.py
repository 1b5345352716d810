"""Statistical models of campaigns, fitted by aggregation or with MLlib."""
