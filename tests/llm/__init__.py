"""Tests for the corpus operators. All texts, personal data and credentials are synthetic."""
