"""Feature engineering: from raw chart credits to the modelling table."""
