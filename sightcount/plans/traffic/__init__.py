"""Traffic reports per device and organisation."""
