"""Data quality: model integrity checks and audits for diagnosing failures."""
