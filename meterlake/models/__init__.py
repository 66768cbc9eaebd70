"""Models trained on validated trips: fares, durations, tips, demand and anomalies."""
