"""Tests for the corpus operators. All texts, labels and identifiers are synthetic."""
