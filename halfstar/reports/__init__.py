"""Human-readable reports for exploratory analysis and model diagnostics."""
