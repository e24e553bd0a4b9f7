"""Machine learning models for leaf health, temperature, humidity, yield and climate groups."""
