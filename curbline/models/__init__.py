"""Models trained on trip data: tariffs, durations, tips, demand, clusters and anomalies."""
