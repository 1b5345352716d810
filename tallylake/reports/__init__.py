"""Campaign finance and vote reports, built from the wide table or from cleaned tables with exact amounts."""
