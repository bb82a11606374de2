"""DataFrame operators for cohorts, lookback features, datasets, sampling and evaluation."""
