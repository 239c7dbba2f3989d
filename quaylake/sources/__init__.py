"""Where data comes from and goes to: table readers, the lakehouse store and CSV parsing."""
