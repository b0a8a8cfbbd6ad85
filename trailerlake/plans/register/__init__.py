"""Master data: vehicles, their devices and services, customers and usage policies."""
