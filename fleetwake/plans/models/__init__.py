"""Models trained on the history: delay risk, forecasts, arrival times and route shapes."""
