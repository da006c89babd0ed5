"""Tests for the corpus operators. All texts, chat turns and URLs are synthetic."""
