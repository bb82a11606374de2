"""Model explainability: feature importances, attributions and dependence curves."""
