"""Tests for the corpus operators. All texts, insults, PII and credentials in these tests are synthetic."""
