"""Census data verification, ingestion, cleaning, analysis and income prediction."""
