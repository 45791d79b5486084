"""End-to-end plans: the warehouse load and the reports built on it."""
