"""Model selection: the cross-validation fold loop, grid search, validation curves, diagnosis."""
