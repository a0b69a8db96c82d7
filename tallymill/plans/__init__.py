"""Query plan tuning that leaves results unchanged: size estimates, skew handling and reuse."""
