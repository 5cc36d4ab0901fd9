"""Models for imputation, code mapping suggestions, subject area assignment and record linkage."""
