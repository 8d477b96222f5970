"""Training and scoring of classifiers."""
