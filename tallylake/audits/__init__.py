"""Data quality audits covering ingested data, changes made by cleaning, and rows excluded from gold."""
