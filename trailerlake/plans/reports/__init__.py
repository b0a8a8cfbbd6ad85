"""Partner reports: one module per report type, plus the request processor."""
