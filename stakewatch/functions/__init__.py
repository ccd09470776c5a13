"""Column expressions for business time, horizons, payout ratios and strict JSON parsing."""
