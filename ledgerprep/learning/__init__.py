"""Models that suggest missing values and detect anomalous journals."""
