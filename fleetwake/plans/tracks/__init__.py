"""Per-vehicle activity over time: trips, dwell episodes, mileage and cleaned tracks."""
