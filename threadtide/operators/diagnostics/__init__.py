"""Statistical tests and transforms of term series and their residuals."""
