"""Tests for the training-data operators. All texts, pages and vectors are synthetic."""
