"""Plans: configuration that is fitted once on historical data, saved, and applied unchanged to new data."""
